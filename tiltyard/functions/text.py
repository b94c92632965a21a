"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes for all Unicode whitespace (Spark's trim only removes ASCII spaces)
# and for cased letters.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A[{WHITESPACE_CHARS}]++|(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]++\z",
        "",
    )


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters, even after a digit or an apostrophe, as in "5Th Coupe D'Été"."""
    runs = F.regexp_extract_all(
        text, F.lit(rf"[{CASED_CHARS}]++|[^{CASED_CHARS}]++"), 0
    )
    return F.array_join(F.transform(runs, F.initcap), "")


def file_key(name: Column) -> Column:
    """Replace every character other than a Unicode letter or number with an underscore."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}]", "_")


def name_match_key(name: Column) -> Column:
    """Build a match key from the name's letters, marks and numbers, with a case- and accent-insensitive collation."""
    return F.collate(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]", ""), "UNICODE_CI_AI")


def extract_mark_sensitive_letters(name: Column) -> Column:
    """Extract letters and their combining marks from scripts where marks denote vowels, tones or voicing, not accents."""
    letter_pattern = r"[\p{L}&&[^\p{IsLatin}\p{IsGreek}\p{IsCyrillic}]]\p{M}*+"
    return F.collate(
        F.array_join(F.regexp_extract_all(name, F.lit(letter_pattern), 0), ""),
        "UNICODE_CI",
    )


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 digits, optionally padded with spaces, as a bigint. Return null for anything else."""
    return F.when(text.rlike(r"\A *+[0-9]{1,18} *+\z"), F.trim(text).cast("bigint"))


def parse_percent(text: Column) -> Column:
    """Parse a plain decimal number, ignoring percent signs and padding. Return null for anything else."""
    number = F.trim(F.replace(text, F.lit("%")))
    return F.when(
        number.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"), number.cast("double")
    )
