"""Column expressions: recoding, height repair, cell counts, weighted scores and seeded hashes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from panelforge import presets


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A text value as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recode(col: Column | str, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Map category strings to integer codes by exact match; anything else gives ``default``.

    With a column name the lookup is built as one SQL expression, which keeps plan construction
    cheap when many columns are derived at once.
    """
    if isinstance(col, str):
        cases = " ".join(f"WHEN {sql_text(k)} THEN {int(v)}" for k, v in mapping.items())
        other = "NULL" if default is None else str(int(default))
        return F.expr(f"CAST(CASE {quote(col)} {cases} ELSE {other} END AS BIGINT)")
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value).cast("bigint")]
    lookup = F.try_element_at(F.create_map(*pairs), col)
    if default is None:
        return lookup
    return F.coalesce(lookup, F.lit(default).cast("bigint"))


def position_class(col: Column | str) -> Column:
    """Court class of a raw position string: 1 frontcourt, 2 backcourt, null for anything else."""
    mapping = {p: presets.BACKCOURT for p in presets.BACKCOURT_POSITIONS}
    mapping.update({p: presets.FRONTCOURT for p in presets.FRONTCOURT_POSITIONS})
    return recode(col, mapping)


def roster_status_code(col: Column | str) -> Column:
    """1 for exactly 'Active'; 2 for 'Inactive', null and any other text."""
    return recode(col, {"Active": 1, "Inactive": 2}, default=2)


def valid_height(col: Column | str) -> Column:
    """True when the text is 1-2 ASCII digits, a hyphen and three ASCII letters, nothing more."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(presets.HEIGHT_PATTERN)


def height_inches(col: Column | str) -> Column:
    """Inches of a spreadsheet-mangled height such as '10-Jun' (6 ft 10 in = 82).

    The three letters are a month name whose number stands for feet (exact case; unknown letters
    give 0 feet) and the leading number is inches. Texts without the form give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    months = F.array(*[F.lit(m) for m in presets.MONTHS])
    feet = F.array_position(months, F.split_part(c, F.lit("-"), F.lit(2)))
    inches = F.split_part(c, F.lit("-"), F.lit(1)).cast("bigint")
    return F.when(valid_height(c), F.lit(12) * feet + inches).cast("bigint")


def null_count(columns: Iterable[str]) -> Column:
    """Number of null cells among the columns of a row."""
    terms = [f"(CASE WHEN {quote(c)} IS NULL THEN 1 ELSE 0 END)" for c in columns]
    return F.expr(" + ".join(terms) if terms else "0")


def zero_count(schema: StructType, columns: Iterable[str]) -> Column:
    """Number of cells equal to zero among the columns; a text cell counts only when it is '0'."""
    types = {f.name: f.dataType for f in schema.fields}
    terms = []
    for c in columns:
        zero = "'0'" if isinstance(types[c], StringType) else "0"
        terms.append(f"(CASE WHEN {quote(c)} = {zero} THEN 1 ELSE 0 END)")
    return F.expr(" + ".join(terms) if terms else "0")


def zero_of(data_type: DataType) -> Column:
    """The zero value of a column type: 0 for numbers, '0' for text."""
    if isinstance(data_type, StringType):
        return F.lit("0")
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    raise TypeError(f"no zero value for {data_type}")


def weighted_score(weights: Mapping[str, float], prefix: str = "") -> Column:
    """Linear combination of columns. Zero weights are kept so that a null input gives a null score."""
    terms = [f"{quote(prefix + name)} * CAST({float(weight)!r} AS DOUBLE)" for name, weight in weights.items()]
    return F.expr(" + ".join(terms))


def fantasy_score(prefix: str = "") -> Column:
    """Fantasy points per game under the default scoring weights."""
    return weighted_score(presets.SCORE_WEIGHTS, prefix)


def seeded_hash(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random 32-bit number per row: the first eight hex digits of md5(seed|keys).

    The same digits come out of any engine with md5, so samples and splits can be checked.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
