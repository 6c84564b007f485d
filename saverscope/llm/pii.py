"""Format-preserving pseudonyms for the personal data in texts.

A validated value is read as digits, put through a keyed Feistel permutation and written back in
its own layout. A card number stays a valid card number and a date a real date. Equal values get
equal pseudonyms in all documents and different values different ones, with no mapping table and no
shuffle. Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from saverscope.llm.columns import let, with_struct_fields
from saverscope.llm.feistel import permute
from saverscope.llm.pii_formats import FORMATS, PiiFormat, interleave

# A value is not part of a longer word, or of a longer number with points or dashes. A date may run
# on into a time of day.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}_])(?<!\d[.-])"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}_]|[.-]\d))"
# Every format needs one of these, and looking for them costs a fraction of the full search.
_PII_PREFILTER_PATTERN = r"[0-9@]|[a-fA-F]{32}"


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the personal data in `text`, and add `n_replaced` and the `kinds` in text order.

    Values that fail validation, such as 30 February or an octet above 255, stay as they are. So do
    dialling codes, mail domains, the letters of an IBAN, and letters outside Latin-1.

    Whoever has `key` can undo the replacement. Its digest is a literal of the query plan and serves
    as well, so guard plans and event logs like the key.

    A null text stays null and an empty one empty, both with nothing replaced. Rows are treated one
    by one, whatever their ids. Added columns replace those of the same name.
    """
    return _replace_pii(docs, key, formats, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and formats."""
    return _replace_pii(docs, key, formats, inverse=True)


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key or not formats:
        raise ValueError("A key and at least one format are required")
    text = col("text")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(each.pattern for each in formats)}){_RIGHT_BOUNDARY}"
    found = when(
        text.rlike(_PII_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    )
    replacements = transform(
        coalesce(found, array()),
        lambda value: _build_replacement(value, key, formats, inverse),
    )

    def rewritten(replaced: Column) -> Column:
        kinds = array_compact(replaced["kind"])
        new_text = interleave(split(text, pattern), replaced["value"])
        return struct(
            when(size(kinds) > 0, new_text).otherwise(text).alias("text"),
            size(kinds).cast("long").alias("n_replaced"),
            kinds.alias("kinds"),
        )

    return with_struct_fields(docs, let(replacements, rewritten))


def _build_replacement(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """A found value's `kind` and new `value`; no kind and the value itself if it is not valid."""
    first_valid = coalesce(
        *(
            when(
                value.rlike(f"^(?:{each.pattern})$"), when(each.is_valid(value), number)
            )
            for number, each in enumerate(formats)
        )
    )

    def replaced(chosen: Column) -> Column:
        def by_format(build: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(chosen == n, build(each)) for n, each in enumerate(formats))
            )

        kind = by_format(lambda each: lit(each.kind))
        permuted = permute(
            by_format(lambda each: each.to_digits(value)), key, kind, inverse
        )
        written = let(
            permuted, lambda new: by_format(lambda each: each.from_digits(value, new))
        )
        return struct(kind.alias("kind"), coalesce(written, value).alias("value"))

    return let(first_valid, replaced)
