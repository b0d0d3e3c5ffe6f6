"""Plain definitions of what the corpus operators return."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def repeated(units_by_doc, length):
    """Places of each document covered by a window that also starts earlier."""
    seen, gone = set(), {}
    for doc, units in sorted(units_by_doc.items()):
        gone[doc] = set()
        for start in range(len(units) - length + 1):
            window = tuple(units[start:start + length])
            if window in seen:
                gone[doc].update(range(start, start + length))
            seen.add(window)
    return gone


def shingles(text, n=5):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + n]) for k in range(max(len(found) - n + 1, 1))} if found else set()


def groups(texts, percent=80):
    """Least doc_id reachable over links, by comparing every pair."""
    sets = {doc: shingles(text) for doc, text in texts.items()}
    least = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def invented_corpus(seed=3, docs=60):
    """Texts of few syllables with copies, near copies, a common passage and repeated phrases."""
    rng = random.Random(seed)

    def sentence(n):
        return [rng.choice("ka lo mi ne ru sa té vo".split()) + rng.choice("ba du fi go".split()) for _ in range(n)]

    passage, texts = sentence(30), {}
    for doc in range(docs):
        kind = rng.random()
        if texts and kind < 0.2:
            own = words(rng.choice(list(texts.values())))
        elif texts and kind < 0.5:
            own = words(rng.choice(list(texts.values())))
            for _ in range(rng.randint(1, 4)):
                if own:
                    own[rng.randrange(len(own))] = "changed" + str(rng.randint(0, 3))
        else:
            own = sentence(rng.randint(0, 120))
        if rng.random() < 0.3:
            at = rng.randint(0, len(own))
            own = own[:at] + passage + own[at:]
        if rng.random() < 0.1:
            own += ["again"] * 40
        texts[doc] = " ".join(own)
    return texts
