"""License notices against a comparison of every block with every notice, on made-up texts."""

import random
import re
import textwrap

from covera.llm import licenses


def table(spark, texts):
    return spark.createDataFrame([(k, t, 0) for k, t in texts], "doc_id long, text string, word int")


def test_notices_are_found_on_one_line_and_wrapped(spark):
    filler = " ".join(f"f{k}" for k in range(90))
    texts = []
    for k, (_, notice) in enumerate(licenses.NOTICES):
        texts += [(2 * k, f"{filler} {notice} {filler}"), (2 * k + 1, textwrap.fill(f"{filler} {notice.upper()}, {filler}", 70, initial_indent="# ", subsequent_indent=" # "))]
    got = {r.doc_id: (r.labels.split(","), r.score) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for k, (label, _) in enumerate(licenses.NOTICES):
        assert label in got[2 * k][0] and got[2 * k] == got[2 * k + 1] and got[2 * k][1] == 1


def test_matches_equal_a_full_comparison(spark):
    rng = random.Random(2)
    notices = [("a", "one two three four five six seven eight nine ten"), ("b", "two four six"), ("c", " ".join(f"w{k}" for k in range(20)))]
    words = [w for _, n in notices for w in n.split()]
    texts = [(k, " ".join(rng.choices(words + ["x"], k=rng.randrange(70)))) for k in range(120)] + [(500, None), (501, ""), (502, "...")]
    want = set()
    for k, text in texts:
        own = re.findall("[a-z0-9]+", text or "")
        for label, notice in notices:
            size, wanted = licenses._block_size(len(notice.split())), set(notice.split())
            for first in range(0, max(1, len(own)), size):
                share = len(wanted & set(own[first : first + 2 * size])) / len(wanted)
                if share >= 0.7 and (first == 0 or first + size < len(own)):
                    want.add((k, first, label, round(share, 9)))
    got = [(r.doc_id, r["first"], r.label, round(r.score, 9)) for r in licenses.notice_matches(table(spark, texts), notices, 0.7).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({label for _, _, label, _ in want}) == 3


def test_rows_that_share_an_id_keep_their_own_notices(spark):
    texts = [(1, "licensed under cc by nc 4 0"), (1, "nothing here"), (1, None), (None, "licensed under cc by sa 4 0"), (None, "licensed under cc by sa 4 0")]
    got = sorted((str(r.doc_id), r.labels) for r in licenses.scan_licenses(table(spark, texts)).collect())
    assert got == [("1", ""), ("1", ""), ("1", "cc-by-nc"), ("None", "cc-by-sa"), ("None", "cc-by-sa")]
    assert licenses.scan_licenses(table(spark, texts).where("false")).count() == 0
