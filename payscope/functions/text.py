"""Text columns: transaction row text, prompts and clean-up of model output.

All functions return Spark Columns built from built-in expressions, so they
stay inside whole-stage code generation. Each has a DuckDB twin (``*_duck``)
that states the same result in SQL for tests.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The prompt the explanation service sends, with its two placeholders.
INLINE_TEMPLATE = (
    'A user just did the following transaction: "{transaction}". '
    "Here are similar past fraud examples: {examples}. Is this suspicious? Why?"
)

# A variant with each part on a line of its own, for models that follow headings.
LONG_TEMPLATE = "Transaction under review: {transaction}\nPast transactions like it: {examples}\nVerdict and reasons:\n"

TEMPLATES = {"inline": INLINE_TEMPLATE, "long": LONG_TEMPLATE}

EXAMPLE_SEPARATOR = "; "

# Characters stripped around model output: Unicode whitespace plus U+001C..U+001F,
# the set Python's str.strip() removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"
_ONLY_WS = rf"(?U)^{_WS}*$"
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _shortest(v: Column, java: Column) -> Column:
    """Shortest round-tripping digits of a double, as Java prints it or re-printed in ``%e`` form.

    Java's own printing is not always shortest for 16 or more significant
    digits, so such values are re-printed at 15, 16 or 17 digits and the
    first that reads back exactly is kept; subnormals try every length.
    Normal doubles need no more: 15 digits always read back when fewer suffice.
    """
    mantissa_digits = F.regexp_replace(F.regexp_replace(java, r"[eE].*$", ""), r"[^0-9]", "")
    significant = F.length(F.regexp_replace(F.regexp_replace(mantissa_digits, "^0+", ""), "0+$", ""))
    subnormal = (F.abs(v) < F.lit(2.2250738585072014e-308)) & (v != 0)
    out = F.when((significant < 16) & ~subnormal, java)
    for digits in range(1, 18):
        candidate = F.format_string(f"%.{digits - 1}e", v)
        out = out.when((subnormal | F.lit(digits >= 15)) & (candidate.cast("double") == v), candidate)
    return out.otherwise(java)


def with_amount_text(df: DataFrame, src: str = "amount", out: str = "amount_text") -> DataFrame:
    """Add ``out``: the double ``src`` printed as Python prints it, but never with an exponent.

    Shortest digits that read back to the same double, at least one digit
    after the point: 10.0, 0.0001, 12500000.0, -56.7. NaN and infinities print
    as nan, inf and -inf. Java already prints plain decimals for
    1e-3 <= |x| < 1e7 with the same digits, so only other values go through
    the exponent rewrite. The rewrite is computed in separate projections so
    that each intermediate is evaluated once and the stage keeps its
    generated code small.
    """
    v = F.col(src)
    t = "__amt_"
    staged = df.withColumn(f"{t}java", v.cast("string"))
    java = F.col(f"{t}java")
    simple = ~java.contains("E") & (F.length(F.regexp_replace(java, r"[^0-9]", "")) < 16)
    staged = staged.withColumn(f"{t}simple", simple)
    need = ~F.col(f"{t}simple") & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    staged = staged.withColumn(f"{t}s", F.when(need, _shortest(v, java)))
    s_ = F.col(f"{t}s")
    body = F.regexp_replace(s_, "^-", "")
    staged = staged.withColumn(f"{t}int", F.regexp_extract(body, r"^([0-9]*)", 1))
    staged = staged.withColumn(f"{t}frac", F.regexp_extract(body, r"^[0-9]*\.?([0-9]*)", 1))
    exp_s = F.regexp_extract(body, r"[eE]\+?(-?[0-9]+)$", 1)
    staged = staged.withColumn(f"{t}exp", F.when(exp_s == "", F.lit(0)).otherwise(exp_s.cast("int")))
    staged = staged.withColumn(f"{t}digits", F.concat(F.col(f"{t}int"), F.col(f"{t}frac")))
    staged = staged.withColumn(f"{t}pos", F.length(F.col(f"{t}int")) + F.col(f"{t}exp"))
    digits, pos = F.col(f"{t}digits"), F.col(f"{t}pos")
    ndig = F.length(digits)
    plain = (
        F.when(pos <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pos), digits))
        .when(pos >= ndig, F.concat(digits, F.repeat(F.lit("0"), pos - ndig), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), pos), F.lit("."), digits.substr(pos + 1, ndig)))
    )
    staged = staged.withColumn(f"{t}plain", plain)
    plain = F.regexp_replace(F.regexp_replace(F.col(f"{t}plain"), r"^0+(?=[0-9])", ""), r"(\.[0-9]+?)0+$", "$1")
    result = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .when(F.col(f"{t}simple"), java)
        .when(s_.startswith("-"), F.concat(F.lit("-"), plain))
        .otherwise(plain)
    )
    staged = staged.withColumn(out, result)
    return staged.drop(*[c for c in staged.columns if c.startswith(t)])


def with_row_text(df: DataFrame, with_device: bool = True, out: str = "text") -> DataFrame:
    """Add ``out``: the space-joined row text ``user_id amount category country [device_type]``.

    Null fields are skipped; empty strings stay as empty fields; strings are
    printed as stored. The indexing job uses the five-field form, the wide
    embedding job the four-field form.
    """
    tmp = "__row_amount"
    staged = with_amount_text(df, "amount", tmp)
    fields = [F.col("user_id").cast("string"), F.col(tmp), F.col("category"), F.col("country")]
    if with_device:
        fields.append(F.col("device_type"))
    return staged.withColumn(out, F.concat_ws(" ", *fields)).drop(tmp)


def is_blank(c: Column | str) -> Column:
    """True when a string is null or holds only whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.rlike(_ONLY_WS)


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode and U+001C..U+001F); inner whitespace stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_WS, "")


def join_examples(examples: Column | str, sep: str = EXAMPLE_SEPARATOR) -> Column:
    """Join example texts in order; an empty or null list gives the empty string."""
    col = F.col(examples) if isinstance(examples, str) else examples
    return F.coalesce(F.array_join(col, sep), F.lit(""))


def render_prompt(transaction: Column | str, examples_text: Column | str, template: str = "inline") -> Column:
    """Fill ``{transaction}`` and ``{examples}`` of a template in one pass.

    The template is split once on the driver into literal pieces and fields,
    so text inside the values (braces, percent signs, quotes) is inserted
    literally and never expanded. A null transaction is inserted as empty.
    """
    tmpl = TEMPLATES.get(template, template)
    values = {
        "transaction": F.coalesce(F.col(transaction) if isinstance(transaction, str) else transaction, F.lit("")),
        "examples": F.coalesce(F.col(examples_text) if isinstance(examples_text, str) else examples_text, F.lit("")),
    }
    parts: list[Column] = []
    for literal, field, _spec, _conv in string.Formatter().parse(tmpl):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            if field not in values:
                raise ValueError(f"unknown template field {field!r}")
            parts.append(values[field])
    return F.concat(*parts) if parts else F.lit("")


def strip_prompt(generated: Column | str, prompt: Column | str) -> Column:
    """Remove every copy of the prompt from model output, then outer whitespace.

    Copies are removed left to right without overlap; a null output stays null.
    """
    g = F.col(generated) if isinstance(generated, str) else generated
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    removed = F.when(F.length(p) > 0, F.replace(g, p, F.lit(""))).otherwise(g)
    return strip_outer_whitespace(removed)


# ---------------------------------------------------------------- DuckDB twins


def amount_text_duck(expr: str) -> str:
    """DuckDB expression equal to :func:`amount_text`."""
    s = f"CAST({expr} AS VARCHAR)"
    body = f"regexp_replace({s}, '^-', '')"
    int_part = f"regexp_extract({body}, '^([0-9]*)', 1)"
    frac = f"regexp_extract({body}, '^[0-9]*\\.?([0-9]*)', 1)"
    exp_s = f"regexp_extract({body}, '[eE]\\+?(-?[0-9]+)$', 1)"
    exp = f"(CASE WHEN {exp_s} = '' THEN 0 ELSE CAST({exp_s} AS INTEGER) END)"
    digits = f"({int_part} || {frac})"
    pos = f"(length({int_part}) + {exp})"
    nd = f"length({digits})"
    plain = (
        f"(CASE WHEN {pos} <= 0 THEN '0.' || repeat('0', -{pos}) || {digits} "
        f"WHEN {pos} >= {nd} THEN {digits} || repeat('0', {pos} - {nd}) || '.0' "
        f"ELSE substr({digits}, 1, {pos}) || '.' || substr({digits}, {pos} + 1) END)"
    )
    plain = f"regexp_replace({plain}, '^0+([0-9])', '\\1')"
    plain = f"regexp_replace({plain}, '(\\.[0-9]+?)0+$', '\\1')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN isnan({expr}) THEN 'nan' "
        f"WHEN {expr} = 'inf'::DOUBLE THEN 'inf' WHEN {expr} = '-inf'::DOUBLE THEN '-inf' "
        f"WHEN starts_with({s}, '-') THEN '-' || {plain} ELSE {plain} END)"
    )


def row_text_duck(with_device: bool = True) -> str:
    """DuckDB expression equal to :func:`row_text`."""
    fields = ["CAST(user_id AS VARCHAR)", amount_text_duck("amount"), "category", "country"]
    if with_device:
        fields.append("device_type")
    return f"concat_ws(' ', {', '.join(fields)})"


def _duck_str(text: str) -> str:
    """A DuckDB string expression for arbitrary text (control characters via chr)."""
    out, buf = [], []
    for ch in text:
        if ch.isprintable() and ch != "'":
            buf.append(ch)
        else:
            if buf:
                out.append("'" + "".join(buf) + "'")
                buf = []
            out.append(f"chr({ord(ch)})")
    if buf:
        out.append("'" + "".join(buf) + "'")
    return "(" + " || ".join(out or ["''"]) + ")"


def render_prompt_duck(transaction: str, examples_text: str, template: str = "inline") -> str:
    """DuckDB expression equal to :func:`render_prompt`."""
    tmpl = TEMPLATES.get(template, template)
    values = {"transaction": f"coalesce({transaction}, '')", "examples": f"coalesce({examples_text}, '')"}
    parts = []
    for literal, field, _spec, _conv in string.Formatter().parse(tmpl):
        if literal:
            parts.append(_duck_str(literal))
        if field is not None:
            parts.append(values[field])
    return "(" + " || ".join(parts) + ")"


def join_examples_duck(examples: str, sep: str = EXAMPLE_SEPARATOR) -> str:
    return f"coalesce(array_to_string({examples}, '{sep}'), '')"


def strip_outer_whitespace_duck(expr: str) -> str:
    return f"trim({expr}, {_duck_str(WHITESPACE_CHARS)})"


def strip_prompt_duck(generated: str, prompt: str) -> str:
    return strip_outer_whitespace_duck(f"replace({generated}, {prompt}, '')")


def is_blank_duck(expr: str) -> str:
    return f"({expr} IS NULL OR {strip_outer_whitespace_duck(expr)} = '')"
