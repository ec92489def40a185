"""Expressions for rendering outbound records from layout templates."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from packflow.domain.layouts import BY_WEIGHT, PER_PACK
from packflow.functions.text import field_at, number

# Unlike trim, this covers tabs and full-width spaces.
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def render(df: DataFrame, layout: str, trim: bool = False) -> Column:
    """Render ``layout`` from ``df``, writing nulls as empty fields and dates as ``yyyyMMdd``."""
    dtypes, exprs = dict(df.dtypes), []
    for literal, name, _, _ in Formatter().parse(layout):
        exprs.append(_quote_sql_literal(literal))
        if name is None:
            continue
        if name not in dtypes:
            raise ValueError(f"the layout names the unknown column {name!r}")
        exprs.append(_field_to_sql(name, dtypes[name], trim))
    return expr(f"concat_ws('', {', '.join(exprs)})")


def is_well_formed(line_col: str, layout: str) -> Column:
    """Check that a rendered line is a single record with the layout's field count.

    Devices do not support quoting, so a comma or line break in a value would corrupt the file.
    """
    expected_commas = "".join(
        literal for literal, *_ in Formatter().parse(layout)
    ).count(",")
    stripped_expr = rf"replace(replace(replace({line_col}, '\r'), '\n'), ',')"
    return expr(
        f"octet_length({line_col}) - octet_length({stripped_expr}) = {expected_commas}"
    )


def to_price_fields() -> dict[str, Column]:
    """Map ``unit_price`` to one CSV price field per pricing mode, setting the unused field to 0."""
    modes = {"weight_price": BY_WEIGHT, "pack_price": PER_PACK}
    return {
        name: expr(f"if(pricing_mode = '{m}', unit_price, 0)")
        for name, m in modes.items()
    }


def from_price_fields(positions: Mapping[str, int]) -> Column:
    """Extract the unit price from the ``fields`` array. Inverse of :func:`to_price_fields`."""
    mode = field_at(positions["pricing_mode"])
    price = when(mode == BY_WEIGHT, field_at(positions["weight_price"]))
    return number(price.when(mode == PER_PACK, field_at(positions["pack_price"])))


def _field_to_sql(name: str, data_type: str, trim: bool) -> str:
    if data_type == "date":
        return f"date_format(`{name}`, 'yyyyMMdd')"
    if data_type == "string" and trim:
        return f"regexp_replace(`{name}`, {_quote_sql_literal(_OUTER_WHITE_SPACE)}, '')"
    return f"string(`{name}`)"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
