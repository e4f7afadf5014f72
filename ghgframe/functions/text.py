"""Column expressions that clean the raw text of facility and emission records.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters counted as white space when trimming: the ASCII controls tab,
# line feed, vertical tab, form feed, carriage return and the file, group,
# record and unit separators, next line (U+0085), and every Unicode space and
# line or paragraph separator (category Z, which holds the no-break space).
WHITE_SPACE = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"
OUTER_WHITE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# A decimal number with optional sign, fraction and exponent, as text.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The suffix the county key drops wherever it occurs.
COUNTY_SUFFIX = " COUNTY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove outer white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(c), OUTER_WHITE_SPACE, "")


def county_key(c: Column | str) -> Column:
    """Upper-case, drop every ' COUNTY', then strip outer white space.

    'Ashford County', '  ashford county\\t' and 'ASHFORD' all give 'ASHFORD';
    'Orleans Parish' stays 'ORLEANS PARISH'.  Null stays null.
    """
    return strip_space(F.regexp_replace(F.upper(_col(c)), COUNTY_SUFFIX, ""))


def state_code(c: Column | str) -> Column:
    """Trimmed, upper-cased state code."""
    return F.upper(strip_space(c))


def number_text(c: Column | str) -> Column:
    """Parse trimmed decimal text into a double; anything else is null.

    '1,200', 'n/a', 'NaN' and '5d' are null, ' 12.5 ' is 12.5.
    """
    t = strip_space(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def whole_number(c: Column | str) -> Column:
    """Number text whose value is whole, as an int ('2015.0' is 2015); else null."""
    v = number_text(c)
    return F.when((v == F.floor(v)) & (F.abs(v) < 2147483648.0), v.cast("int"))


def whole_id(c: Column | str) -> Column:
    """Number text whose value is whole, as a long without rounding; else null."""
    t = strip_space(_col(c))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,10)"))
    return F.when(v == F.floor(v), v.try_cast("long"))


def is_non_numeric(c: Column | str) -> Column:
    """True for text that is present, not blank and not number text."""
    t = strip_space(_col(c))
    return _col(c).isNotNull() & (t != "") & ~t.rlike(NUMBER_PATTERN)


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed accents); null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def name_key(c: Column | str, normalize: bool = True) -> Column:
    """Normalised facility name: NFC, upper case, single inner spaces, trimmed.

    ``normalize=False`` skips the NFC step, for text known to be ASCII (which
    NFC leaves unchanged), so that it never leaves the JVM.
    """
    text = nfc(_col(c)) if normalize else _col(c)
    return strip_space(F.regexp_replace(F.upper(text), rf"{WHITE_SPACE}+", " "))


def is_ascii(c: Column | str) -> Column:
    """True for text made only of ASCII characters."""
    return _col(c).rlike(r"^[\x00-\x7F]*$")
