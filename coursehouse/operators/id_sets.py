"""Bitmap sets of integer ids: one row per ``word`` (a range of 64 ids) with its ``bits`` mask.

The representation is exact for any ids. Nearby ids share a row; the worst case is one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.operators.frames import summarize
from coursehouse.workspace import materialize_with_metrics

# Maximum rows in a broadcast filter. Beyond this, distant ranges collide, adding false positives.
FILTER_SLOTS = 1 << 18


def _bit_mask(number: str) -> str:
    return f"shiftleft(1L, int(({number}) & 63))"


def build_id_bitmaps(rows: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Encode each group's ids as ``word`` and ``bits``, with the input ``row_count`` per word.

    Rows with a null id are counted under the null word.
    """
    encoded = rows.selectExpr(
        *group_cols, f"shiftright({key}, 6) AS word", f"{_bit_mask(key)} AS bit"
    )
    return summarize(
        encoded, *group_cols, "word", bits="bit_or(bit)", row_count="count(*)"
    )


def prefilter_unknown_ids(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null id isn't in ``known``, plus false positives with nearby ids.

    Only bitmaps are shuffled. The words containing an unknown id are packed into a second-level
    bitmap, which is broadcast to filter the rows without shuffling them.
    """
    known_words = build_id_bitmaps(known, key).selectExpr("word", "bits AS known_bits")
    unknown_words = (
        build_id_bitmaps(rows.filter(f"{key} IS NOT NULL"), key)
        .join(known_words.hint("merge"), "word", "left")
        .filter("bits & ~coalesce(known_bits, 0L) != 0")
        .selectExpr(f"pmod(word, {64 * FILTER_SLOTS}) AS folded")
    )
    filter_slots, metrics = materialize_with_metrics(
        build_id_bitmaps(unknown_words, "folded").selectExpr(
            "word AS _slot", "bits AS _words"
        ),
        "unknown-ids",
        slots="count(*)",
    )
    if not metrics["slots"]:
        return rows.limit(0)
    slot_sql = f"pmod(shiftright({key}, 12), {FILTER_SLOTS})"
    word_mask_sql = _bit_mask(f"shiftright({key}, 6)")
    matches_filter = F.expr(f"{slot_sql} = _slot AND {word_mask_sql} & _words != 0")
    return rows.join(F.broadcast(filter_slots), matches_filter, "left_semi")
