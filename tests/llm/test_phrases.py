import random
import re
from collections import Counter, defaultdict

from vitrina.llm import phrases


def plain_collocations(rows, least, longest, top):
    """The same by plain loops over (lang, text)."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if a >= least}
        inner = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        rated = []
        for p, a in frequent.items():
            if len(p) > 1 and inner[p] < a:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rated.append((" ".join(p), a, count[p[:k]], count[p[k:]], total[lang], score))
        rated.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        result += [(lang, i + 1, *r) for i, r in enumerate(rated[:top])]
    return sorted(result)


def test_equals_plain_counting(documents):
    draw = random.Random(3)
    words = ["Alpha", "beta", "γάμμα", "delta\t", "a", "a", "of.", "the", "the", "No break", "x,y", "\n", "中文"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(40))) for _ in range(400)]
    texts += [None, "", " \t ", "...", "a a a a a a a", "one two three four five six " * 30, texts[0]]
    rows = [(i, text, draw.choice(["en", "de", None, "und"])) for i, text in enumerate(texts)]
    docs = documents(*rows).select("lang", "text")
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(map(tuple, phrases.collocations(docs, least=least, top=top).collect()))
        assert got == plain_collocations([(r[2], r[1]) for r in rows], least, 5, top)
        assert got


def test_sample_does_not_change_the_result(documents):
    docs = documents(*[(i, "one two three four five six seven") for i in range(40)]).select("lang", "text")
    counts = [sorted(map(str, phrases.phrase_counts(docs, 4, 30, fraction, 1).collect())) for fraction in (0.0, 0.3, 1.0)]
    assert counts[0] == counts[1] == counts[2] and len(counts[0]) == 7 + 6 + 5 + 4 + 1


def test_empty_table(documents):
    assert phrases.collocations(documents((1, "a b")).limit(0)).count() == 0
