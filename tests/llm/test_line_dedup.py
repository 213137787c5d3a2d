from collections import Counter

from starmill.llm.line_dedup import drop_common_lines
from tests.helpers import final_plan, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

COPYRIGHT_NOTICE = "é" * 20 + "all rights reserved."


def test_common_line_is_kept_only_in_document_with_largest_id(spark_at_scale):
    short_line = COPYRIGHT_NOTICE[1:]
    rare_line = COPYRIGHT_NOTICE + " in four documents"
    records = [
        (
            1,
            f"first\n{COPYRIGHT_NOTICE}\n\n{COPYRIGHT_NOTICE}\n{short_line}\n{rare_line}\n",
        ),
        (
            2,
            f" \t{COPYRIGHT_NOTICE.replace('all', 'ALL')}\r\n{short_line}\n{rare_line}",
        ),
        (2, f"{short_line}\n{rare_line}"),
        (
            3,
            f"{COPYRIGHT_NOTICE.upper()}\n {COPYRIGHT_NOTICE}\n{short_line}\n{rare_line}",
        ),
        (4, COPYRIGHT_NOTICE),
        (4, COPYRIGHT_NOTICE),
        (None, f"{short_line}\n{COPYRIGHT_NOTICE}"),
        (5, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\n{short_line}\n{rare_line}"),
    ]
    assert rows(drop_common_lines(documents(spark_at_scale, records))) == Counter(
        [
            (1, f"first\n\n{short_line}\n{rare_line}\n", 7, 2),
            (2, f"{short_line}\n{rare_line}", 3, 1),
            (2, f"{short_line}\n{rare_line}", 2, 0),
            (3, records[3][1], 4, 0),
            (4, "", 1, 1),
            (4, "", 1, 1),
            (None, short_line, 2, 1),
            (5, records[7][1], 4, 0),
        ]
    )


def test_edge_case_rows_pass_through_without_python_udf(spark):
    cleaned = drop_common_lines(documents(spark, EDGE_CASE_ROWS))
    assert rows(cleaned) == Counter(
        (i, text or "", (text or "").count("\n") + 1, 0) for i, text in EDGE_CASE_ROWS
    )
    assert "MapInArrow" not in final_plan(cleaned)


def test_removes_common_lines_from_very_long_text(spark):
    records = [
        (0, f"{COPYRIGHT_NOTICE}\nown\n" * 100_000),
        *((doc_id, COPYRIGHT_NOTICE) for doc_id in range(1, 5)),
    ]
    cleaned = drop_common_lines(documents(spark, records)).filter("doc_id = 0")
    assert rows(cleaned) == {(0, "own\n" * 100_000, 200_001, 100_000): 1}
