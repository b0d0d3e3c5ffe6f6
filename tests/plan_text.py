"""Plan text helpers shared by tests."""


def formatted_plan(df) -> str:
    """The formatted physical plan, with every scan's filters and read schema in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)
