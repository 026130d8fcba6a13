"""Word extraction, tokenization and payload decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.functions.numbers import is_prime

# A word is a sequence of Unicode letters, Unicode numbers, underscores and ASCII apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}_']+"
# Punctuation removed by ``sanitize``.
PUNCTUATION = ".,;"
# Decorations used in the word report for a count of one and for prime counts.
SINGLE_ORNAMENT = "✧･ﾟ"
PRIME_ORNAMENT = "❀･ﾟ✧･ﾟ"


def words(text: ColumnOrName) -> Column:
    """Extract all words in order, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_on_space(text: ColumnOrName) -> Column:
    """Split on single spaces, keeping empty tokens. Other whitespace is not a delimiter."""
    return F.split(text, " ")


def sanitize(text: ColumnOrName) -> Column:
    """Remove periods, commas and semicolons, then convert to lowercase."""
    text = as_column(text)
    for char in PUNCTUATION:
        text = F.replace(text, F.lit(char))
    return F.lower(text)


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, returning null for invalid input instead of inserting replacement characters."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def label_count(
    word: ColumnOrName,
    count: ColumnOrName,
    single_ornament: str = SINGLE_ORNAMENT,
    prime_ornament: str = PRIME_ORNAMENT,
) -> Column:
    """Format as ``word: count``, wrapping the word in mirrored ornaments if the count is one or prime."""
    word, count = as_column(word), as_column(count)

    def wrap(ornament: str) -> Column:
        return F.concat(F.lit(ornament), word, F.lit(ornament[::-1]))

    label = (
        F.when(count == 1, wrap(single_ornament))
        .when(is_prime(count), wrap(prime_ornament))
        .otherwise(word)
    )
    return F.concat(label, F.lit(": "), count.cast("string"))
