"""String parsing and formatting for marketplace ids, category lists, trader lists and integers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a valid trader or vehicle id, and the separators in 'Saloon/Estate' and '[id1, id2]'.
ID_LENGTH = 36
CATEGORY_SEPARATOR = "/"
LIST_SEPARATOR = ", "


def has_id_length(text: Column | str) -> Column:
    """Check whether the string is `ID_LENGTH` code points long. The format is not validated."""
    return F.length(text) == ID_LENGTH


def split_categories(text: Column | str) -> Column:
    """Split 'A/B' into categories without normalising them, or return null if there are none.

    Trailing empty elements are dropped; leading and inner ones are kept as the empty category.
    """
    trimmed = F.rtrim(text, F.lit(CATEGORY_SEPARATOR))
    return F.when(trimmed != "", F.split(trimmed, CATEGORY_SEPARATOR))


def format_list(ids: Column) -> Column:
    """Format an array of ids as the string '[id1, id2]'."""
    return F.concat(F.lit("["), F.array_join(ids, LIST_SEPARATOR), F.lit("]"))


def split_list(text: Column | str) -> Column:
    """Split '[id1, id2]' into an array, keeping empty elements to preserve positions."""
    return F.split(F.regexp_replace(text, r"\A\[|\]\z", ""), LIST_SEPARATOR)


def integer_or_null(text: Column) -> Column:
    """Parse 1 to 18 digits with an optional minus sign, else null. A plain cast also accepts whitespace and a plus."""
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def normalise_spelling(text: Column | str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to lower case."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
