"""Parse CSV sheets, each stored in the ``body`` column of one row, into typed records.

Spark's CSV reader applies one header to all files and cannot number records, while every sheet here has
its own header. Sheets are therefore parsed with regular expressions, which also keeps the work in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.evaluation import evaluate_once
from tiltyard.functions.rates import win_rate
from tiltyard.functions.text import parse_count, parse_percent
from tiltyard.operators.skew import repartition_small_scan
from tiltyard.operators.stats import MATCHUP_KEY, sum_results
from tiltyard.sinks.headers import LEGACY_WIN_RATE_HEADER, Layout

SHEET_KEY = ["sheet_id"]
RATE_PRECISION = 0.01

# RFC 4180: a field may start with a quoted section, in which commas, line breaks and doubled quotes are literal text.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_HEADER_PATTERN = rf"\A\ufeff?+(?:\r?\n)*+({_RECORD_PATTERN})"
_TERMINATED_RECORD_PATTERN = rf"(?:\A\ufeff)?+({_RECORD_PATTERN})(?:\r?\n|\z)"
_WIDE_COUNT_TYPE = "decimal(38, 0)"
_NUMERIC_PARSERS = {
    "wins": parse_count,
    "losses": parse_count,
    "total_matches": parse_count,
    "win_rate": parse_percent,
}


def records(
    sheets: DataFrame, required: Layout, optional: Layout | None = None
) -> DataFrame:
    """Parse the data records of sheets that have all required headers, adding a 1-based ``record_no``.

    Empty fields, missing fields and invalid numbers become null. Derived values are not recomputed.
    """
    layout = required | (optional or {})
    valid_sheets = _with_header(repartition_small_scan(sheets, "sheet_id")).filter(
        F.size(_missing_columns(required)) == 0
    )
    with_positions = valid_sheets.withColumns(
        {name: _column_position(name, header) for name, header in layout.items()}
    )

    lines = F.array_remove(
        F.regexp_extract_all("body", F.lit(_TERMINATED_RECORD_PATTERN), 1), ""
    )
    numbered_lines = with_positions.select(
        "sheet_id", *layout, F.posexplode(lines).alias("record_no", "line")
    )
    with_fields = numbered_lines.filter("record_no > 0").withColumn(
        "fields", evaluate_once(_fields(F.col("line")))
    )

    field_columns = [
        _unquote(F.get("fields", F.col(name) - 1)).alias(name) for name in layout
    ]
    raw_records = with_fields.select("sheet_id", "record_no", *field_columns)
    return raw_records.withColumns(
        {
            name: _NUMERIC_PARSERS.get(name, _null_if_empty)(F.col(name))
            for name in layout
        }
    )


def get_rejected_sheets(sheets: DataFrame, required: Layout) -> DataFrame:
    """Return the sheets that lack a body or a required header, with the rejection ``reason`` and their ``body``."""
    missing = _missing_columns(required)
    reason = F.when(F.col("body").isNull(), "no body").otherwise(
        F.concat(F.lit("lacks "), F.array_join(missing, ", "))
    )
    return (
        _with_header(sheets)
        .filter(F.size(missing) > 0)
        .select("sheet_id", reason.alias("reason"), "body")
    )


def merge_matchups(matchups: DataFrame) -> DataFrame:
    """Aggregate complete matchup records across all sheets, recomputing totals and rates from wins and losses.

    A sum that overflows ``bigint`` becomes null, so one sheet with extreme values does not fail the job.
    """
    decimal_counts = {
        name: F.col(name).cast(_WIDE_COUNT_TYPE) for name in ("wins", "losses")
    }
    complete = matchups.dropna(subset=[*MATCHUP_KEY, "wins", "losses"]).withColumns(
        decimal_counts
    )
    per_sheet = complete.groupBy(*SHEET_KEY, *MATCHUP_KEY).agg(*sum_results())
    merged = per_sheet.groupBy(*MATCHUP_KEY).agg(
        F.count("*").alias("sheets"), *sum_results()
    )
    wins = F.col("wins")
    total = F.col("wins") + F.col("losses")
    counts = {"wins": wins, "losses": F.col("losses"), "total_matches": total}
    rate = {"win_rate": win_rate(wins.cast("double"), total.cast("double"))}
    bigint_counts = {name: count.try_cast("bigint") for name, count in counts.items()}
    return merged.filter(total > 0).withColumns(bigint_counts | rate)


def audit_matchups(matchups: DataFrame) -> DataFrame:
    """Count the records and internal consistency violations in each matchup sheet."""
    wins = F.col("wins")
    losses = F.col("losses")
    decided = F.col("wins") + F.col("losses")
    is_forward = F.col("hero") <= F.col("opponent_hero")
    is_backward = F.col("hero") >= F.col("opponent_hero")
    conditions = {
        "records": F.lit(True),
        "incomplete": F.expr(
            " OR ".join(f"{name} IS NULL" for name in _NUMERIC_PARSERS)
        ),
        "wrong_totals": F.col("total_matches") != decided,
        "wrong_rates": F.abs(F.col("win_rate") - 100 * F.try_divide(wins, decided))
        > RATE_PRECISION,
    }
    # Symmetry check: A's wins against B must equal B's losses against A, and vice versa.
    is_unbalanced = [
        F.sum(
            (
                F.when(is_forward, forward_count).otherwise(0)
                - F.when(is_backward, backward_count).otherwise(0)
            ).cast(_WIDE_COUNT_TYPE)
        )
        != 0
        for forward_count, backward_count in ((wins, losses), (losses, wins))
    ]
    num_directions = F.max(is_forward.cast("int")) + F.max((~is_forward).cast("int"))
    with_filled_keys = matchups.fillna("", list(MATCHUP_KEY))
    pairs = with_filled_keys.groupBy(
        *SHEET_KEY, F.least(*MATCHUP_KEY), F.greatest(*MATCHUP_KEY)
    ).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        (F.count("*") - num_directions).alias("repeated"),
        ((F.count(decided) == F.count("*")) & (is_unbalanced[0] | is_unbalanced[1]))
        .cast("int")
        .alias("unbalanced_pairs"),
    )
    totals = [
        F.sum(name).alias(name)
        for name in [*conditions, "repeated", "unbalanced_pairs"]
    ]
    return pairs.groupBy(SHEET_KEY).agg(*totals)


def sort_within_sheets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition by sheet and sort so that each sheet's rows are written contiguously in the given order."""
    return df.repartition(*SHEET_KEY).sortWithinPartitions(*SHEET_KEY, *order_by)


def _with_header(sheets: DataFrame) -> DataFrame:
    header = F.regexp_extract(F.coalesce("body", F.lit("")), _HEADER_PATTERN, 1)
    return sheets.withColumn(
        "header", evaluate_once(F.transform(_fields(header), _unquote))
    )


def _column_position(name: str, header: str) -> Column:
    """Return the 1-based position of the column's first occurrence in the header, or 0 if it is missing."""
    position = F.array_position("header", header)
    if name == "win_rate":
        position = F.when(position > 0, position).otherwise(
            F.array_position("header", LEGACY_WIN_RATE_HEADER)
        )
    return position.cast("int")


def _missing_columns(required: Layout) -> Column:
    missing_headers = [
        F.when(_column_position(name, header) == 0, header)
        for name, header in required.items()
    ]
    return F.array_compact(F.array(*missing_headers))


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
