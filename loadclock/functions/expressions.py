"""Column expressions shared by the turnaround jobs.

All of them are built from Spark's own functions, so they compile into
whole-stage code and never leave the JVM.  The logs come from a database that
compares text case-insensitively, ignores trailing spaces in ``=``, counts
hours and days as calendar boundaries crossed, and truncates integer
averages; the helpers here reproduce those rules exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKSLASH = "\\"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text keys


def text_key(c: Column | str) -> Column:
    """Comparison key: lower case, trailing spaces removed (NULL stays NULL)."""
    return F.lower(F.rtrim(col(c)))


def normalize_path(c: Column | str, prefixes: Iterable[tuple[str, str]]) -> Column:
    """Replace every occurrence of each drive alias with its network share."""
    out = col(c)
    for old, new in prefixes:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def join_path(folder: Column | str, name: Column | str) -> Column:
    """Folder, backslash, name; NULL when either part is NULL."""
    return F.concat(col(folder), F.lit(BACKSLASH), col(name))


def longer_name(source_name: Column | str, file_name: Column | str) -> Column:
    """The source name when it is strictly longer (ignoring trailing spaces),
    otherwise the file name, even when that is NULL."""
    a, b = col(source_name), col(file_name)
    return F.when(F.length(F.rtrim(a)) > F.length(F.rtrim(b)), a).otherwise(b)


def basename(c: Column | str) -> Column:
    """Text after the last backslash, or the whole text when there is none."""
    return F.substring_index(col(c), BACKSLASH, -1)


def remove_all(c: Column, token: str) -> Column:
    """Remove every occurrence of ``token`` from lower-cased text ``c``."""
    return F.replace(c, F.lit(token.lower()), F.lit(""))


def strip_token_key(c: Column | str, token: str) -> Column:
    """Comparison key of a path with every ``token`` removed."""
    return text_key(remove_all(F.lower(col(c)), token))


# Map-name suffixes removed, in this order, before catalog and load-side map
# names are compared.
MAP_SUFFIXES = (".dtsx", ".tf.xml", ".Map.xml")


def map_key(name: Column | str, load_side: bool = False, symmetric: bool = False) -> Column:
    """Comparison key of a map name: its basename, lower-cased, with the map
    suffixes removed wherever they occur.

    On the load side a name that holds a folder keeps ``.Map.xml`` unless
    ``symmetric`` is set; that asymmetry is how the load log was matched.
    """
    n = col(name)
    base = F.lower(basename(n))
    without_two = remove_all(remove_all(base, MAP_SUFFIXES[0]), MAP_SUFFIXES[1])
    without_all = remove_all(without_two, MAP_SUFFIXES[2])
    if load_side and not symmetric:
        key = F.when(F.instr(n, BACKSLASH) > 0, without_two).otherwise(without_all)
    else:
        key = without_all
    return F.rtrim(key)


def file_stem(path: Column | str, ext: Column | str) -> Column:
    """Lower-cased name to test against a file pattern.

    With a backslash: the basename with every ``.ext`` removed (NULL when the
    extension is NULL).  Without one: the whole path.
    """
    p, e = col(path), col(ext)
    stem = F.when(e.isNull(), F.lit(None).cast("string")).otherwise(
        F.replace(F.lower(basename(p)), F.concat(F.lit("."), F.lower(e)), F.lit(""))
    )
    return F.when(F.instr(p, BACKSLASH) > 0, stem).otherwise(F.lower(p))


# ----------------------------------------------------------- LIKE patterns


def like_regex(pattern: Column | str, contains: bool = False) -> Column:
    """Java regex equivalent to a SQL Server LIKE pattern, case folded.

    ``%`` is any run, ``_`` one character, ``[...]`` a character class (``^``
    negates); everything else, backslash included, is literal.  A pattern
    whose brackets do not pair up is matched with its brackets as literals.
    ``contains`` wraps the pattern in ``%...%``.
    """
    p = F.lower(col(pattern))
    escaped = F.regexp_replace(p, r"([\\.+*?(){}|$])", r"\\$1")
    escaped = F.regexp_replace(escaped, r"(?<!\[)\^", r"\\^")
    paired = p.rlike(r"^([^\[\]]|\[\^?[^\[\]]+\])*$")
    with_classes = F.regexp_replace(
        F.regexp_replace(escaped, r"%(?![^\[]*\])", ".*"), r"_(?![^\[]*\])", "."
    )
    literal_brackets = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(escaped, r"([\[\]])", r"\\$1"), "%", ".*"),
        "_",
        ".",
    )
    body = F.when(paired, with_classes).otherwise(literal_brackets)
    if contains:
        body = F.concat(F.lit(".*"), body, F.lit(".*"))
    return F.concat(F.lit("(?s)^"), body, F.lit("$"))


def matches_like(text: Column | str, pattern: Column | str, contains: bool = False) -> Column:
    """``text LIKE pattern`` with SQL Server wildcards, ignoring case."""
    return F.regexp_like(F.lower(col(text)), like_regex(pattern, contains))


def wildcard_to_like(pattern: Column | str) -> Column:
    """Catalog file patterns use ``*``; LIKE uses ``%``."""
    return F.replace(col(pattern), F.lit("*"), F.lit("%"))


# ------------------------------------------------------------ time arithmetic


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of clock-hour boundaries crossed from ``start`` to ``end``.

    10:59 to 11:01 is one hour and 10:00 to 10:59 is none.  Works on
    timestamps without zone, so the session time zone never matters.
    """
    s, e = col(start), col(end)
    return (days_between(s, e).cast("long") * 24 + F.hour(e) - F.hour(s)).cast("long")


def landed_at(created: Column | str, modified: Column | str, tolerance_days: int = 5) -> Column:
    """When a file landed: its modified time if that is earlier than its create
    time by fewer than ``tolerance_days`` midnights, else its create time."""
    c, m = col(created), col(modified)
    earlier = (c > m) & (days_between(m, c) < tolerance_days)
    return F.when(earlier, m).otherwise(c)


def roll_weekend(ts: Column | str) -> Column:
    """A Saturday or Sunday becomes 00:00 of the following Monday."""
    t = col(ts)
    monday = F.next_day(F.to_date(t), "Mon").cast("timestamp_ntz")
    return F.when(F.weekday(t) >= 5, monday).otherwise(t)


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = F.to_date(col(ts))
    return F.date_sub(d, F.weekday(d))


# ------------------------------------------------------------------ labels


def frequency_label(f: Column | str) -> Column:
    """Report label: trailing spaces removed; NULL or empty becomes Adhoc."""
    return F.coalesce(F.nullif(F.rtrim(col(f)), F.lit("")), F.lit("Adhoc"))


def frequency_rank(key: Column | str) -> Column:
    """Report order of frequencies: Daily, Weekly, BiWeekly, then the rest."""
    k = F.lower(col(key))
    return (
        F.when(k == "daily", 1).when(k == "weekly", 2).when(k == "biweekly", 3).otherwise(4)
    )


# --------------------------------------------------------------- arithmetic


def hours_to_days(hours: Column | str) -> Column:
    """Whole hours as days, rounded half up to four places."""
    return (col(hours).cast("decimal(20,0)") / F.lit(24).cast("decimal(2,0)")).cast(
        "decimal(18,4)"
    )


def int_div(total: Column | str, count: Column | str) -> Column:
    """Integer division truncated toward zero (-3 over 2 is -1); exact."""
    return F.call_function("div", col(total).cast("long"), col(count).cast("long"))


def percent(part: Column | str, total: Column | str) -> Column:
    """``part / total`` rounded half up to four places, times 100, as double.

    57 of 800 gives 7.13.  Exact integer arithmetic; NULL when total is 0.
    """
    p, t = col(part).cast("long"), col(total).cast("long")
    scaled = F.when(t == 0, F.lit(None).cast("long")).otherwise(
        int_div(p * 20000 + t, t * 2)
    )
    return (scaled.cast("double") / 100).cast("double")


def round_half_even_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded half to even to ``scale``
    places, for integer inputs and a positive denominator, as double."""
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    scaled = n * F.lit(10**scale).cast("long")
    r = F.pmod(scaled, d)
    q = int_div(scaled - r, d)
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) != 0))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(d <= 0, F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(float(10**scale))
    )
