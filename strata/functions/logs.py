"""Column expressions that read Common Log Format lines.

Two rules are used. The *slot rule* (valid line) looks only at the first
``[`` of a line: it must be followed by ``dd/Mon/yyyy:HH`` forming a real
date with hour 00-23; everything after the hour is ignored, so a line cut
short after its hour still counts. The *full-line rule* (well-formed line)
requires the complete ``host ident user [dd/Mon/yyyy:HH:MM:SS zone]
"METHOD path[ PROTO]" status bytes`` layout.

Both are pure Spark SQL expressions: one regular expression per field,
evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations as written in log stamps, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Four-hour slots of the day: label, first hour, end hour (exclusive).
SLOTS = [("0-4", 0, 4), ("4-8", 4, 8), ("8-12", 8, 12),
         ("12-16", 12, 16), ("16-20", 16, 20), ("20-24", 20, 24)]

# The first bracketed stamp up to its hour, captured as one 14-character text "dd/Mon/yyyy:HH".
STAMP_PREFIX = r"^[^\[]*\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2})"

# The complete line layout. Host, ident, user, zone, method, path and
# protocol hold no spaces, so once a line matches, its fields are the
# space-separated tokens of the line.
FULL_LINE = (
    r"^[^ ]+ [^ ]+ [^ ]+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]"
    r" \"[^ ]+ [^ ]+(?: [^ ]+)?\" \d{3} (?:\d+|-)\z"
)

def _month_number(month: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month).cast("int")


def _real_date(day: Column, month: Column, year: Column) -> Column:
    """DATE for day/month-name/year text, NULL when it is not a real calendar date."""
    ts = F.try_make_timestamp_ntz(
        years=year.cast("int"), months=_month_number(month), days=day.cast("int"),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return F.when(_month_number(month) > 0, ts.cast("date"))


def seal(df: DataFrame, parsed: Column, drop: list[str]) -> DataFrame:
    """Append the fields of struct ``parsed`` through a one-row generator.

    Catalyst pushes a filter on a derived column below projections and
    repartitions, inlining the derivation into the scan stage; the parse
    would then run there and again above. Predicates are not pushed through
    a generator, so filters on the parsed columns stay above the point where
    each line is parsed once.
    """
    keep = [c for c in df.columns if c not in drop]
    return df.select(*keep, F.inline(F.array(parsed)))


def _day_from_stamp(stamp: Column) -> Column:
    ok = (stamp != "") & (F.substring(stamp, 13, 2).cast("int") <= 23)
    return F.when(ok, _real_date(F.substring(stamp, 1, 2), F.substring(stamp, 4, 3), F.substring(stamp, 8, 4)))


def add_stamp(df: DataFrame, value: str = "value", day: str = "day", hour: str = "hour") -> DataFrame:
    """Add ``day`` and ``hour`` of the first stamp under the slot rule (NULL when not valid).

    The stamp is matched once into its own column; day and hour are then
    cheap substrings of it. Keeping the match in a separate projection
    makes Spark evaluate the regular expression once per line.
    """
    staged = df.withColumn("_stamp", F.regexp_extract(F.col(value), STAMP_PREFIX, 1))
    staged = staged.withColumn("_day", _day_from_stamp(F.col("_stamp")))
    parsed = F.struct(F.col("_day").alias(day),
                      F.when(F.col("_day").isNotNull(), F.substring("_stamp", 13, 2).cast("int")).alias(hour))
    return seal(staged.drop(day, hour), parsed, ["_stamp", "_day"])


def slot_label(hour: Column) -> Column:
    """The four-hour slot label of an hour, NULL for a NULL hour."""
    expr = None
    for label, start, end in SLOTS:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def html_file(value: Column) -> Column:
    r"""File name of a line holding '.html' (case-sensitive), else NULL.

    The whole line is searched: the first stretch between slashes that holds
    '.html', from its start to the end of its last '.html' (what the pattern
    ``[^/]*\.html`` matches first). The first '.html' of the line lies in
    that stretch, so the name is the text since the preceding '/' plus the
    text up to the last '.html' before the next '/'. Only linear string
    functions are used: a backtracking pattern is quadratic on long paths.
    """
    pos = F.locate(".html", value)
    head = F.substring_index(F.substring(value, F.lit(1), pos - 1), "/", -1)
    tail = F.substring_index(F.substring(value, pos, F.lit(1 << 30)), "/", 1)
    last = F.length(tail) - F.locate("lmth.", F.reverse(tail)) + 1
    return F.when(pos > 0, F.concat(head, F.substring(tail, F.lit(1), last)))


def add_html_file(df: DataFrame, value: str = "value", out: str = "file") -> DataFrame:
    """Add the HTML file name column (NULL for lines without '.html'), computed once per line."""
    return seal(df.drop(out), F.struct(html_file(F.col(value)).alias(out)), [])


def _event_time(stamp: Column) -> Column:
    """TIMESTAMP_NTZ of ``dd/Mon/yyyy:HH:MM:SS`` text, NULL unless a real date and time."""
    day, month, year = F.substring(stamp, 1, 2), F.substring(stamp, 4, 3), F.substring(stamp, 8, 4)
    hour, minute, second = F.substring(stamp, 13, 2), F.substring(stamp, 16, 2), F.substring(stamp, 19, 2)
    return F.when(
        (_month_number(month) > 0) & (second.cast("int") <= 59),
        F.try_make_timestamp_ntz(
            years=year.cast("int"), months=_month_number(month), days=day.cast("int"),
            hours=hour.cast("int"), mins=minute.cast("int"), secs=second.cast("int")),
    )


def well_formed(value: Column) -> Column:
    """True when the line has the full layout and its stamp is a real date and time."""
    stamp = F.substring(F.split_part(value, F.lit(" "), F.lit(4)), 2, 20)
    return F.coalesce(value.rlike(FULL_LINE) & _event_time(stamp).isNotNull(), F.lit(False))


def add_request(df: DataFrame, value: str = "value", out: str = "request") -> DataFrame:
    """Add a struct of typed request fields for well-formed lines (NULL otherwise).

    One regular-expression match checks the layout; the fields are then the
    space-separated tokens (9 without a protocol, 10 with one). The stamp
    must be a real date and time; the zone is kept as text and not applied.
    Fields are kept byte for byte. Tokens and time are computed in their own
    projections so each is evaluated once per line.
    """
    staged = df.withColumn("_t", F.when(F.col(value).rlike(FULL_LINE), F.split(F.col(value), " ")))
    staged = staged.withColumn("_ts", _event_time(F.substring(F.element_at("_t", 4), 2, 20)))
    t, ts = F.col("_t"), F.col("_ts")
    has_protocol = F.size(t) == 10
    path_tok, protocol_tok, zone_tok = F.element_at(t, 7), F.element_at(t, 8), F.element_at(t, 5)
    raw_bytes = F.when(has_protocol, F.element_at(t, 10)).otherwise(F.element_at(t, 9))
    fields = F.struct(
        F.element_at(t, 1).alias("host"),
        ts.alias("event_time"),
        F.substring(zone_tok, F.lit(1), F.length(zone_tok) - 1).alias("zone"),
        ts.cast("date").alias("day"),
        F.hour(ts).alias("hour"),
        F.substring(F.element_at(t, 6), 2, 1 << 30).alias("method"),
        F.when(has_protocol, path_tok).otherwise(F.substring(path_tok, F.lit(1), F.length(path_tok) - 1)).alias("path"),
        F.when(has_protocol, F.substring(protocol_tok, F.lit(1), F.length(protocol_tok) - 1)).alias("protocol"),
        F.when(has_protocol, F.element_at(t, 9)).otherwise(F.element_at(t, 8)).cast("int").alias("status"),
        F.when(raw_bytes != "-", raw_bytes.try_cast("bigint")).alias("bytes"),
    )
    return seal(staged.drop(out), F.struct(F.when(ts.isNotNull(), fields).alias(out)), ["_t", "_ts"])
