"""Line-level deduplication: remove boilerplate lines shared by many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.rows import select_keyed_texts, look_up, materialize_and_clean_shuffle
from starmill.llm.words import WHITE_SPACE
from starmill.operators.frames import with_column_no_pushdown
from starmill.sources.scratch import materialize, releases_scratch

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the one with the largest ``doc_id``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing A-Z. Normalized lines
    shorter than ``min_length`` code points are always kept. Returns one row per input row, with
    ``doc_id``, the remaining ``text``, ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and null
    ids sort first. Lines are shuffled as 128-bit hashes, with map-side partial aggregation.
    """
    texts = select_keyed_texts(docs)
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    doc_lines = look_up(
        texts, _find_positions_to_drop(texts, min_documents, min_length), "row", "left"
    ).select(
        "row.doc_id", dropped_positions.alias("dropped"), _split_lines().alias("lines")
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return doc_lines.select(
        "doc_id",
        F.array_join(
            F.transform(retained_positions, lambda position: F.col("lines")[position]),
            "\n",
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


@releases_scratch
def _find_positions_to_drop(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    lines = texts.select("row", F.posexplode(_split_lines()).alias("position", "line"))
    line_hashes = materialize(
        with_column_no_pushdown(
            lines, "line", F.btrim("line", F.lit(WHITE_SPACE.decode()))
        )
        .filter(F.length("line") >= min_length)
        .select(
            "row",
            "position",
            F.unhex(
                F.md5(F.translate("line", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()))
            ).alias("hash"),
        )
    )
    common_hashes = materialize_and_clean_shuffle(
        line_hashes.select("hash", "row.doc_id")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    return (
        look_up(line_hashes, common_hashes, "hash")
        .filter(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _split_lines() -> Column:
    return F.split("text", "\n", -1)
