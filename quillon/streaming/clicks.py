"""Click-stream transforms: event time from epoch text, first delivery per event, hourly and
sliding windows, sessions, ordered events per hour, payload parsing.

The transforms take any set of events. Counts and session pieces of several sets, such as the
micro-batches of a stream, add up to those of all events.

Every aggregate here is partial (combined in each task before its shuffle), and no per-user
window runs over all of one user's rows: sessions and previous-row lookups are cut into time
buckets and stitched across bucket edges by small per-(user, bucket) tables, so a user holding
a large share of the stream does not become one long task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon.functions.dates import MICROS_PER_HOUR, epoch_text_to_timestamp, utc_date, utc_hour
from quillon.operators.ordered import BUCKET, bucketed, time_bucket

RAW_COLUMNS = ["DT", "event_id", "user_id", "event_type", "page", "value", "payload", "received_at"]

# Event types of the shop, in report column order.
EVENT_TYPES = ["view", "click", "search", "add_to_basket", "remove_from_basket", "purchase"]

MICROS_PER_MINUTE = 60_000_000

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField(
            "customer",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("country", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "lines",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("sku", T.StringType()),
                        T.StructField("qty", T.IntegerType()),
                        T.StructField("price", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("q", T.StringType()),
        T.StructField("ref", T.StringType()),
    ]
)


_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "wrong",
}


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value, also if an object repeats a name; false for null,
    empty or truncated text, and for text after the value. A parser stops at the end of the value it
    reads; text that goes on after it breaks as soon as it stands inside a list or an object."""
    in_list = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), "v array<string>, wrong string", _STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, wrong string", _STRICT_JSON)
    return text.isNotNull() & in_list["wrong"].isNull() & in_object["wrong"].isNull()


def parsed_payload(text: Column) -> Column:
    """The payload as a typed struct; null when the text is null or not valid JSON."""
    return F.when(is_json(text), F.from_json(text, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts`` from the epoch text ``DT`` (null when it is not a number) and lower-case
    ``event_type``."""
    return df.withColumn("event_ts", epoch_text_to_timestamp(F.col("DT"))).withColumn(
        "event_type", F.lower(F.col("event_type"))
    )


def first_deliveries(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the delivery received first. Deliveries of one id received at
    the same instant are told apart by the other columns in order (nulls first), so the pick is
    repeatable. A partial ``min`` over a struct led by ``received_at``."""
    cols = cols or [c for c in df.columns if c != "event_id"]
    rest = [c for c in cols if c not in ("event_id", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("__f")
    return df.groupBy("event_id").agg(first).select(
        "event_id", *[F.col(f"__f.{c}").alias(c) for c in ["received_at", *rest]]
    )


def timed_events(raw: DataFrame) -> DataFrame:
    """Each event once (its first delivery), with an event time; rows whose ``DT`` gives no
    time are left out."""
    return with_event_time(first_deliveries(raw)).filter(F.col("event_ts").isNotNull())


def epoch_times(raw: DataFrame) -> DataFrame:
    return raw.select("event_id", "received_at", "DT", epoch_text_to_timestamp(F.col("DT")).alias("event_ts"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour and event type, as tumbling windows [start, start + 1 hour)."""
    start = utc_hour(F.col("event_ts"))
    return (
        events.groupBy(start.alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "event_type", "events")
    )


def sliding_counts(events: DataFrame, size_minutes: int = 60, slide_minutes: int = 5) -> DataFrame:
    """Events per window of ``size_minutes`` starting at every multiple of ``slide_minutes``
    (UTC), for windows holding at least one event.

    Events are first counted per slide-wide step (one small row per non-empty step); each step
    count is then added to the ``size / slide`` windows that cover it. The large input is
    aggregated once, never copied per window.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a whole number of slides")
    slide = slide_minutes * MICROS_PER_MINUTE
    per_window = size_minutes // slide_minutes
    steps = events.groupBy(time_bucket(F.col("event_ts"), slide).alias("__s")).agg(F.count(F.lit(1)).alias("__n"))
    spread = steps.select(F.explode(F.sequence(F.col("__s") - (per_window - 1), F.col("__s"))).alias("__w"), "__n")
    return spread.groupBy("__w").agg(F.sum("__n").alias("events")).select(
        F.timestamp_micros(F.col("__w") * slide).alias("window_start"),
        F.timestamp_micros(F.col("__w") * slide + size_minutes * MICROS_PER_MINUTE).alias("window_end"),
        "events",
    )


def low_rate_alerts(counts: DataFrame, floor_per_second: float = 4000.0) -> DataFrame:
    """Counted windows with their event rate per second and whether it is under the floor."""
    seconds = (F.unix_micros("window_end") - F.unix_micros("window_start")) / 1_000_000
    return counts.withColumn("rate", F.col("events") / seconds).withColumn("alert", F.col("rate") < floor_per_second)


def ordered_in_hour(events: DataFrame) -> DataFrame:
    """Per user and UTC hour: the event ids ordered by event time, ties by id."""
    pairs = F.sort_array(F.collect_list(F.struct("event_ts", "event_id")))
    return events.groupBy("user_id", utc_hour(F.col("event_ts")).alias("window_start")).agg(
        F.transform(pairs, lambda p: p["event_id"]).alias("event_ids")
    )


def late_window_counts(events: DataFrame, allowed_minutes: int = 120) -> DataFrame:
    """Per UTC hour and type: events whose first delivery came at most ``allowed_minutes``
    after their event time (counted), and those that came later (reported, not counted)."""
    limit = allowed_minutes * MICROS_PER_MINUTE
    on_time = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_ts"))) <= limit
    return events.groupBy(utc_hour(F.col("event_ts")).alias("window_start"), "event_type").agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late")
    )


def type_pivot(events: DataFrame) -> DataFrame:
    """Events per UTC day with one column per event type (null when the day has none)."""
    return (
        events.groupBy(utc_date(F.col("event_ts")).alias("day"))
        .pivot("event_type", EVENT_TYPES)
        .agg(F.count(F.lit(1)))
    )


def session_ids(events: DataFrame, key: str, ts: str, gap_minutes: int = 60, tiebreak: str = "event_id",
                bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``session_no``: the number of the key's session holding each event, where a session
    ends when the next event of the key comes more than ``gap_minutes`` later.

    The previous event of each row is found inside its (key, hour bucket); for a bucket's first
    row it is the last event of the key's previous non-empty bucket, read from a table of one
    row per (key, bucket). Session starts are then numbered by a running count, again per
    bucket plus a per-key offset over that small table.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    staged = bucketed(events, key, ts, bucket_micros).withColumn("__m", F.unix_micros(F.col(ts)))
    inside = Window.partitionBy(*BUCKET).orderBy("__m", tiebreak)
    local = staged.withColumn("__prev", F.lag("__m").over(inside))
    split = F.col("__prev").isNotNull() & ((F.col("__m") - F.col("__prev")) > gap)
    # Starts inside a bucket are counted from the local window; whether a bucket's first row
    # starts a session depends on the gap from the previous bucket's last row.
    edges = local.groupBy(*BUCKET).agg(
        F.min("__m").alias("__lo"), F.max("__m").alias("__hi"), F.count_if(split).alias("__inner")
    )
    by_key = Window.partitionBy("__k", "__null").orderBy("__b")
    edges = edges.withColumn("__prev_hi", F.lag("__hi").over(by_key)).withColumn(
        "__opens", (F.col("__prev_hi").isNull() | ((F.col("__lo") - F.col("__prev_hi")) > gap)).cast("long")
    )
    offsets = edges.select(
        *BUCKET,
        "__opens",
        F.coalesce(
            F.sum(F.col("__opens") + F.col("__inner")).over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__before"),
    )
    is_start = F.when(F.col("__prev").isNull(), F.col("__opens")).otherwise(
        ((F.col("__m") - F.col("__prev")) > gap).cast("long")
    )
    numbered = local.join(offsets, BUCKET).withColumn("__start", is_start)
    running = F.sum("__start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.select(*events.columns, (F.col("__before") + running).alias("session_no"))


def session_pieces(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per-user sessions among ``events``: first and last event time, and number of events."""
    return session_ids(events, "user_id", "event_ts", gap_minutes).groupBy("user_id", "session_no").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
    ).drop("session_no")


def joined_pieces(pieces: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """The sessions of all events, from the pieces found in parts of them: pieces of a user that
    overlap or lie at most the gap apart are one session. The window sees one row per piece, not per
    event, so a busy user has at most a few dozen rows per day and part."""
    by_user = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_ts") - F.unix_micros(reached) > gap_minutes * MICROS_PER_MINUTE
    opens = pieces.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("long"))
    return (
        opens.withColumn("session_no", F.sum("opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session_no")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"))
        .drop("session_no")
    )


def sessions(pieces: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per-user sessions: first event time, last event time plus the gap, events, and seconds
    from first to last event."""
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1_000_000
    return joined_pieces(pieces, gap_minutes).select(
        "user_id", F.col("first_ts").alias("session_start"),
        (F.col("last_ts") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"), "events",
        seconds.cast("long").alias("duration_s"),
    )


def repeat_flags(rows: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per user, ordered by event time, arrival and id: the previous row's event id, and
    whether this row repeats it. The previous row of a bucket's first row comes from the
    last row of the user's previous non-empty bucket."""
    order = ["event_ts", "received_at", "event_id"]
    staged = bucketed(rows, "user_id", "event_ts", bucket_micros)
    inside = Window.partitionBy(*BUCKET).orderBy(*order)
    local = staged.withColumn("__prev", F.lag("event_id").over(inside)).withColumn(
        "__first", F.row_number().over(inside) == 1
    )
    lasts = staged.groupBy(*BUCKET).agg(F.max_by("event_id", F.struct(*order)).alias("__last"))
    by_user = Window.partitionBy("__k", "__null").orderBy("__b")
    joined = local.join(lasts.select(*BUCKET, F.lag("__last").over(by_user).alias("__carry")), BUCKET)
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.select(
        "event_id", "user_id", "event_ts", "received_at", prev.alias("prev_event_id"),
        F.coalesce(prev == F.col("event_id"), F.lit(False)).alias("is_repeat"),
    )


def payload_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct record (all columns but ``received_at``, nulls equal), with its
    earliest arrival."""
    keys = [c for c in RAW_COLUMNS if c != "received_at"]
    return raw.groupBy(*keys).agg(F.min("received_at").alias("received_at"))


def payload_fields(raw: DataFrame) -> DataFrame:
    p = parsed_payload(F.col("payload"))
    return raw.select(
        "event_id",
        "received_at",
        p["order_id"].alias("order_id"),
        p["customer"]["id"].alias("customer_id"),
        p["customer"]["city"].alias("customer_city"),
        p["sku"].alias("sku"),
        p["qty"].alias("qty"),
        p["q"].alias("q"),
        F.size(p["lines"]).alias("__n"),
        p["lines"].isNull().alias("__none"),
    ).select(
        "event_id", "received_at", "order_id", "customer_id", "customer_city", "sku", "qty", "q",
        F.when(~F.col("__none"), F.col("__n")).cast("int").alias("line_count"),
    )


def purchases(raw: DataFrame) -> DataFrame:
    """Purchase events, each once, with a valid JSON payload parsed."""
    first = first_deliveries(raw.select(*RAW_COLUMNS))
    return first.filter((F.lower(F.col("event_type")) == "purchase") & is_json(F.col("payload"))).select(
        "event_id", "received_at", parsed_payload(F.col("payload")).alias("p")
    )


def purchase_customers(bought: DataFrame) -> DataFrame:
    """One row per customer of ``purchases``: the address of the latest one, orders, and money spent.
    Line items without a quantity or a price add nothing."""
    spent = F.aggregate(
        F.coalesce("p.lines", F.array()), F.lit(0.0), lambda total, line: total + F.coalesce(line["qty"] * line["price"], F.lit(0.0))
    )
    latest = F.max_by(F.struct("p.customer.city", "p.customer.country"), F.struct("received_at", "event_id"))
    known = bought.where("p.customer.id is not null").groupBy(F.col("p.customer.id").alias("customer_id"))
    return known.agg(latest.alias("address"), F.count_distinct("p.order_id").alias("orders"), F.sum(spent).alias("spent")).select(
        "customer_id", "address.city", "address.country", "orders", "spent"
    )


def purchase_orders(bought: DataFrame) -> DataFrame:
    """One row per purchase with its order and customer."""
    return bought.select("event_id", F.col("p.order_id").alias("order_id"), F.col("p.customer.id").alias("customer_id"))


def purchase_lines(bought: DataFrame) -> DataFrame:
    """One row per line item of each of ``purchases``, with its 1-based position."""
    return bought.select(
        "event_id", F.col("p.order_id").alias("order_id"), F.col("p.customer.id").alias("customer_id"),
        F.posexplode(F.col("p.lines")).alias("__pos", "__line"),
    ).select(
        "event_id", "order_id", "customer_id", (F.col("__pos") + 1).cast("int").alias("line_no"),
        F.col("__line.sku").alias("sku"), F.col("__line.qty").alias("qty"), F.col("__line.price").alias("price"),
    )


def purchases_in_city(raw: DataFrame, city: str) -> DataFrame:
    """Purchases whose customer city equals ``city`` exactly."""
    return purchase_orders(purchases(raw).filter(F.col("p.customer.city") == F.lit(city)))


def ingest_rows(raw: DataFrame) -> DataFrame:
    """Parse every delivery: good rows have an event time and a payload that is null or valid
    JSON. Adds ``__good``; works on batch and streaming frames alike (no aggregation)."""
    ts = epoch_text_to_timestamp(F.col("DT"))
    good = ts.isNotNull() & (F.col("payload").isNull() | is_json(F.col("payload")))
    return raw.withColumn("event_ts", ts).withColumn("__good", good)


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("__good")).select(
        "event_id", "user_id", F.lower(F.col("event_type")).alias("event_type"), "event_ts",
        F.when(F.trim(F.col("value")) != "", F.trim(F.col("value")).try_cast("double")).alias("value"),
        utc_date(F.col("event_ts")).alias("event_date"),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("__good")).select(*RAW_COLUMNS)
