"""Column expressions that read one-line packet summaries and dump file names.

A summary line looks like::

    7  0.001234 10.0.0.1 → 10.0.0.9 TCP 1514 40123 → 5001 [PSH, ACK] Seq=1 Ack=1 Win=502 Len=1448

Tokens are maximal runs of non-white-space characters (white space as
Python's ``str.split`` defines it), so padding and leading tabs vanish.
Lines are first normalised (every white-space character becomes a space,
ends trimmed), so later patterns only need to split on spaces.
Everything here is a native Spark expression over one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() defines it: every character c with chr(c).isspace().
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
ARROW = "→"

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS = r"^[0-9]+$"

# Key=value fields of a summary line: (prefix, output column, Spark type).
TCP_FIELDS = [
    ("Seq=", "seq", "bigint"),
    ("Ack=", "ack", "bigint"),
    ("Win=", "window_size", "int"),
    ("Len=", "payload_length", "int"),
    ("MSS=", "mss", "int"),
    ("TSval=", "tsval", "bigint"),
    ("TSecr=", "tsecr", "bigint"),
    ("WS=", "window_scale", "int"),
]

# TCP flag names that may appear inside a bracketed flag group.
FLAG_NAMES = ["FIN", "SYN", "RST", "PSH", "ACK", "URG", "ECE", "CWR", "NS"]


def normalised(line: Column) -> Column:
    """The line with every white-space character turned into a space and the ends trimmed."""
    return F.trim(F.translate(line, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS)))


def tokens(norm: Column) -> Column:
    """Tokens of a normalised line (see ``normalised``) as ``array<string>``."""
    return F.split(norm, " +")


def header_ok(toks: Column) -> Column:
    """At least 10 tokens and some token equal to the arrow."""
    return (F.size(toks) >= 10) & F.array_contains(toks, ARROW)


def numbers_ok(toks: Column) -> Column:
    """Token 0 is an integer and token 1 a decimal number."""
    return (F.get(toks, 0).rlike(INTEGER) & F.get(toks, 0).try_cast("bigint").isNotNull()
            & F.get(toks, 1).rlike(DECIMAL))


def _field_keys() -> str:
    return "|".join(p[:-1] for p, _, _ in TCP_FIELDS)


def field_arrays(line: Column) -> tuple[Column, Column, Column]:
    """All ``Key=value`` tokens of the known keys of a normalised line, in line order.

    Returns ``(keys, values, integer_count)``: the key and value texts of
    every such token, and how many of them hold an integer value.
    """
    pattern = f"(?:^| )({_field_keys()})=([^ ]*)"
    integer = f"(?:^| )(?:{_field_keys()})=[+-]?[0-9]+(?= |$)"
    keys = F.regexp_extract_all(line, F.lit(pattern), 1)
    values = F.regexp_extract_all(line, F.lit(pattern), 2)
    return keys, values, F.size(F.regexp_extract_all(line, F.lit(integer), 0))


def field_text(keys: Column, values: Column, prefix: str, reversed_keys: Column | None = None) -> Column:
    """Value text of the last token starting with ``prefix``; NULL when none does.

    ``reversed_keys`` may pass ``reverse(keys)`` computed once for all fields.
    """
    rev = F.reverse(keys) if reversed_keys is None else reversed_keys
    pos = F.array_position(rev, F.lit(prefix[:-1]))
    return F.when(pos > 0, F.element_at(values, -pos.cast("int")))


def last_field(keys: Column, values: Column, prefix: str, spark_type: str) -> Column:
    """The value of the last token starting with ``prefix``, cast; NULL when absent."""
    return field_text(keys, values, prefix).try_cast(spark_type)


def fields_ok(keys: Column, values: Column, integer_count: Column) -> Column:
    """Every field token holds an integer, and each kept (last) value fits its column."""
    texts = {name: field_text(keys, values, prefix) for prefix, name, _ in TCP_FIELDS}
    return fields_ok_from(keys, integer_count, texts)


def fields_ok_from(keys: Column, integer_count: Column, texts: dict[str, Column]) -> Column:
    """``fields_ok`` given the last value text of each field (``texts`` by output column name)."""
    ok = F.size(keys) == integer_count
    for _, name, typ in TCP_FIELDS:
        text = texts[name]
        ok = ok & (text.isNull() | text.try_cast(typ).isNotNull())
    return ok


def tcp_flags_text(norm: Column) -> Column:
    """The last token of a normalised line starting with ``[`` (so cut at white space), or ``''``."""
    return F.regexp_extract(norm, r"^(?:.* )?(\[[^ ]*)", 1)


def tcp_flag_set(line: Column) -> Column:
    """Flag names of the last ``[...]`` group whose ``, ``-separated parts are all flag names."""
    groups = F.regexp_extract_all(line, F.lit(r"\[([^\[\]]*)\]"), 1)
    names = F.array(*[F.lit(n) for n in FLAG_NAMES])
    flag_groups = F.filter(groups, lambda g: F.forall(F.split(g, ", "), lambda p: F.array_contains(names, p)))
    last = F.try_element_at(flag_groups, F.lit(-1))
    return F.when(last.isNull(), F.array().cast("array<string>")).otherwise(F.split(last, ", "))


_PORT_PAIR = f"(?:^| )([0-9]+) +{ARROW} +([0-9]+)(?= |$)"


def l4_ports(line: Column) -> tuple[Column, Column]:
    """Ports of a normalised line's first ``digits → digits`` token triple, as ``(src, dst)``; both NULL if none."""
    src = F.regexp_extract(line, _PORT_PAIR, 1).try_cast("int")
    dst = F.regexp_extract(line, _PORT_PAIR, 2).try_cast("int")
    both = src.isNotNull() & dst.isNotNull()
    return F.when(both, src), F.when(both, dst)


# ---------------------------------------------------------------- file names

def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def name_parts(base: Column) -> dict[str, Column]:
    """Switch name, port number and direction from ``<switch>-eth<N>_<in|out>...``.

    ``valid`` is false when the name has no ``-`` or the interface part,
    with every ``eth`` removed, is not ASCII digits.
    """
    dash = F.instr(base, "-")
    switch = F.substring_index(base, "-", 1)
    rest = F.substring(base, dash + 1, 1 << 20)
    iface = F.substring_index(rest, "_", 1)
    digits = F.replace(iface, F.lit("eth"), F.lit(""))
    valid = (dash > 0) & digits.rlike(DIGITS) & digits.try_cast("int").isNotNull()
    direction = F.when(base.contains("_in"), "in").otherwise("out")
    return {
        "valid": valid,
        "switch_name": F.when(valid, switch),
        "port_number": F.when(valid, digits.try_cast("int")),
        "capture_direction": F.when(valid, direction),
    }
