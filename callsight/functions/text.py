"""Text keys and escaping."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Any run of white space, Unicode spaces included.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def squeeze_spaces(text: Column) -> Column:
    """White-space runs made one space, then trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form (vectorised over an Arrow batch)."""
    return text.str.normalize("NFC")


def name_key(text: Column) -> Column:
    """Identity of a person's name: NFC form, spaces squeezed and trimmed, lower case."""
    return F.lower(squeeze_spaces(nfc(text)))


def model_key(text: Column) -> Column:
    """Identity of a model name: spaces squeezed and trimmed, lower case."""
    return F.lower(squeeze_spaces(text))


def escape_html(text: Column) -> Column:
    """Escape &, < and > (ampersand first); quotes are left alone; NULL becomes ''."""
    escaped = F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")),
                                  F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    return F.coalesce(escaped, F.lit(""))
