import re
from collections import defaultdict

from dinelake.llm.lines import dedup_lines, without_repeated_lines
from tests.llm.helpers import by_id, documents

NOTICE = "All rights reserved, see the notice."
ACCENTS = "É" * 19 + "x"


def plain(texts, min_chars=20, min_docs=3):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    return {i: "\n".join(line for line in (text or "").split("\n") if len(holders[key(line)]) < min_docs or i == max(holders[key(line)])) for i, text in enumerate(texts, 1)}


TEXTS = [
    None, "", "\n", f"{NOTICE}\nown\n{NOTICE}", f"\t{NOTICE.upper()} \r\nb", f"{NOTICE}\n\n{NOTICE}\nlast", "short\nshort", "short", "short",
    ACCENTS, f"{ACCENTS}\n{'É' * 19}", f"x\n{ACCENTS} ", "É" * 19, "É" * 19, "a line that only two share\n1", "a line that only two share\n2",
    " a line with another outer space", "a line with another outer space", "a line with another outer space", "line\n" * 60_000 + NOTICE, NOTICE,
]


def test_matches_a_plain_count(spark):
    found = by_id(dedup_lines(documents(spark, TEXTS)))
    want = plain(TEXTS)
    assert {i: r["kept_text"] for i, r in found.items()} == want
    assert found[4]["n_lines"] == 3 and found[4]["n_dropped"] == 2 and found[1]["n_lines"] == 1


def test_all_rows_and_columns_stay(spark):
    docs = documents(spark, TEXTS)
    cleaned = without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    rows = by_id(cleaned)
    assert len(rows) == len(TEXTS) and rows[4]["text"] == "own" and rows[4]["n_chars"] == 3 and rows[4]["document"] == "extra"
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_an_id_count_but_keep_their_lines(spark):
    docs = documents(spark, [NOTICE, NOTICE, NOTICE]).replace(1, None, "doc_id")
    assert {r["doc_id"]: r["kept_text"] for r in dedup_lines(docs).collect()} == {None: NOTICE, 2: "", 3: NOTICE}
