"""Format-preserving pseudonymization of PII.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses and dates are validated
and then permuted among the valid values of their format by a keyed Feistel network. As a result,
pseudonyms pass the same validation as the originals, are consistent across documents, never
collide, and are reversible with the key. Matches that fail validation are left unchanged.

The space of email addresses is too large to rank, so a second network permutes the letters and
digits of the local part in place. The domain and punctuation are preserved.

Each row is processed independently, with no shuffle or lookup table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from grantlake.llm.columns import interleave, let, null_to_empty
from grantlake.llm.pii_formats import FORMATS

FEISTEL_ROUNDS = 10

_EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,63}+@[\p{L}\p{N}.-]{1,253}\.\p{L}{2,63}"
)
_EMAIL_SYMBOL_PATTERN = "[^._%+-]"
_VALUE_PATTERN = "|".join(fmt.pattern for fmt in FORMATS)

# A match must not be part of a longer word or dotted number, though a time may follow a date. The
# lookahead on the first character avoids trying every format on most words.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{_EMAIL_PATTERN}"
    rf"|(?=[\d(+A-Z])(?<!\d\.)(?:{_VALUE_PATTERN})(?:(?=T\d\d:)|(?![\p{{L}}\p{{N}}]|\.\d)))"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``pii_counts`` map of counts by kind.

    Null and empty texts are unchanged and get an empty map. Long texts are not truncated.
    Each input row produces one output row, including duplicates. Other columns pass through, except
    that an existing ``pii_counts`` is replaced. A digest of ``key`` appears in the query plan, so
    Spark's logs are as sensitive as the key itself.
    """
    return _replace_pii(docs, key, backwards=False)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Restore the values replaced by ``pseudonymize``.

    Dates without leading zeros may be restored zero-padded. The local part of an email address is
    restored in lowercase, and cannot be recovered if it contained non-ASCII characters.
    """
    return _replace_pii(docs, key, backwards=True)


def feistel_permute(ranked: Column, tweak: Column, backwards: bool = False) -> Column:
    """Permute ``ranked.number`` within ``[0, ranked.rows * ranked.columns)``, keyed by ``tweak``.

    The number is treated as a grid cell. Rounds alternately shift its row and its column, each by a
    hash of the other (Black and Rogaway, Ciphers with Arbitrary Finite Domains, 2002). The grid
    size equals the format's domain size, so the result is always in range.
    """
    rows, columns = ranked["rows"], ranked["columns"]

    def apply_round(cell: Column, round_index: Column) -> Column:
        def shift_coordinate(
            coordinate: Column, other: Column, modulus: Column
        ) -> Column:
            return pmod(
                coordinate
                + _round_function(backwards, tweak, rows, columns, round_index, other),
                modulus,
            )

        row, column = cell[0], cell[1]
        row_shifted = array(shift_coordinate(row, column, rows), column)
        column_shifted = array(row, shift_coordinate(column, row, columns))
        return when(round_index % 2 == 0, row_shifted).otherwise(column_shifted)

    initial_cell = array(
        call_function("div", ranked.number, columns), ranked.number % columns
    )
    return aggregate(
        _round_indices(backwards),
        initial_cell,
        apply_round,
        lambda cell: cell[0] * columns + cell[1],
    )


def feistel_permute_symbols(
    symbols: Column, tweak: Column, backwards: bool = False
) -> Column:
    """Encrypt an array of digits and lowercase letters, preserving each position's character class.

    Rounds alternately shift the symbols at even and odd positions by a hash of the other half. Any
    other character is mapped to a letter from a to z.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_symbol(symbol: Column, position: Column) -> Column:
            other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
            is_digit = symbol.between("0", "9")
            base_code = when(is_digit, ord("0")).otherwise(ord("a"))
            radix = when(is_digit, 10).otherwise(26)
            rank = (
                F.ascii(symbol)
                - base_code
                + _round_function(backwards, tweak, round_index, position, other_half)
            )
            shifted = char(base_code + pmod(rank, radix))
            return when(position % 2 == round_index % 2, shifted).otherwise(symbol)

        return transform(state, shift_symbol)

    return aggregate(
        _round_indices(backwards), symbols.cast("array<string>"), apply_round
    )


def _round_indices(backwards: bool) -> Column:
    return lit(sorted(range(FEISTEL_ROUNDS), reverse=backwards))


def _round_function(backwards: bool, *inputs: Column) -> Column:
    """Return the first 60 bits of the inputs' SHA-256, negated when decrypting."""
    digest = sha2(concat_ws("|", *inputs), 256)
    shift = conv(digest.substr(1, 15), 16, 10).cast("bigint")
    return -shift if backwards else shift


def _replace_pii(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    matches = regexp_extract_all(null_to_empty("text"), lit(_CANDIDATE_PATTERN), 0)
    with_replacements = docs.drop("pii_counts").select(
        struct("*").alias("row"),
        transform(
            matches, lambda match: _build_replacement(match, key_digest, backwards)
        ).alias("found"),
    )

    rewritten = interleave(split("row.text", _CANDIDATE_PATTERN), col("found.text"))
    kinds = array_compact("found.kind")
    text = when(size(kinds) > 0, rewritten).otherwise(col("row.text"))
    counts = transform(
        sort_array(array_distinct(kinds)),
        lambda kind: struct(kind, size(F.filter(kinds, lambda other: other == kind))),
    )
    return with_replacements.select(
        col("row").withField("text", text).alias("row"),
        map_from_entries(counts).alias("pii_counts"),
    ).select("row.*", "pii_counts")


def _build_replacement(match: Column, key_digest: Column, backwards: bool) -> Column:
    """Build a struct of a match's ``kind`` (null if invalid) and its replacement ``text``."""

    def build_struct(kind: Column, text: Column) -> Column:
        return struct(kind.cast("string").alias("kind"), text.alias("text"))

    def permute_match(format_index: Column) -> Column:
        def select_by_format(options: list[Column]) -> Column:
            return coalesce(
                *[when(format_index == i, option) for i, option in enumerate(options)]
            )

        def permute_and_unrank(ranked: Column) -> Column:
            number = feistel_permute(ranked, concat(key_digest, kind), backwards)
            text = let(
                number,
                lambda new_rank: select_by_format(
                    [fmt.spell(match, new_rank) for fmt in FORMATS]
                ),
            )
            return when(ranked.isNotNull(), build_struct(kind, text)).otherwise(
                unchanged
            )

        kind = lit([fmt.kind for fmt in FORMATS])[format_index]
        return let(
            select_by_format([fmt.rank(match) for fmt in FORMATS]), permute_and_unrank
        )

    unchanged = build_struct(lit(None), match)
    email = build_struct(lit("email"), _permute_email(match, key_digest, backwards))
    matching_indices = [
        when(match.rlike(f"^(?:{fmt.pattern})$"), i) for i, fmt in enumerate(FORMATS)
    ]
    return when(match.contains("@"), email).otherwise(
        let(coalesce(*matching_indices), permute_match)
    )


def _permute_email(address: Column, key_digest: Column, backwards: bool) -> Column:
    """Permute the local part, using a separate permutation per domain and local-part layout."""
    local_part = lower(substring_index(address, "@", 1))
    domain = substring_index(address, "@", -1)
    punctuation = split(local_part, _EMAIL_SYMBOL_PATTERN)
    symbols = regexp_extract_all(local_part, lit(_EMAIL_SYMBOL_PATTERN), 0)
    tweak = concat_ws("|", key_digest, lower(domain), punctuation)
    new_local_part = interleave(
        punctuation, feistel_permute_symbols(symbols, tweak, backwards)
    )
    return concat_ws("@", new_local_part, domain)
