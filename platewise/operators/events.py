"""Review and rating events: decoding topic messages, normalising, validating, producing.

Topic values are decoded with ``try_parse_json`` into a VARIANT, of which only top-level fields are
read: a value that is not a JSON object is recognised as such (never half-parsed), and fields of
nested objects play no part. Each step's columns are computed once per message, whatever
filters and expressions follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import decimal_text, fullwidth_to_ascii, parse_double, parse_int, parse_long
from platewise.functions.steps import computed
from platewise.functions.text import strip_or_empty
from platewise.operators.numbering import number_rows
from platewise.schemas import RATING_COLUMNS

REPLAY_SOURCE = "csv_replay"
FORM_SOURCE = "flask_review_form"
DEFAULT_SOURCE = "replay"


# --- decoding --------------------------------------------------------------------------

# JSON numbers become texts that begin with this character, which no text holds (it is none in Unicode).
# They keep their spelling that way, and a numeric 0 can be told apart from the text "0".
_NUMBER_MARK = "\uffff"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+[,}\]])"
# Everything between two numbers: texts are passed as a whole.
_UP_TO_NUMBER = rf'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'
_END = "end"


def _top_fields(messages: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """Columns ``keep``, ``parsed`` (the value is one JSON object) and each field as text.

    Texts are as sent, numbers marked, JSON null and absent fields null. Of a repeated field the last
    value counts. The columns are named as the fields, with an underscore before.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.regexp_replace("value", _UP_TO_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    # The parser stops after one value; a second element behind it shows that nothing else follows.
    value = F.try_parse_json(F.concat(F.lit("["), marked, F.lit(f',"{_END}"]')))
    whole = F.col("value").rlike(r"^\s*\{") & (F.try_variant_get("_v", "$[1]", "string") == _END)
    return computed(computed(messages, [value.alias("_v")], sorted({"value", *keep})),
                     [F.coalesce(whole, F.lit(False)).alias("parsed"),
                      *[F.try_variant_get("_v", f"$[0].{f}", "string").alias(f"_{f}") for f in fields]], keep)


def _is_number(field: str) -> Column:
    return F.col(f"_{field}").startswith(_NUMBER_MARK)


def _text(field: str) -> Column:
    """A field as text: texts as sent, numbers in their JSON spelling."""
    text = F.col(f"_{field}")
    return F.when(text.contains(_NUMBER_MARK), F.regexp_replace(text, f'"?{_NUMBER_MARK}([^"]*)"?', "$1")).otherwise(text)


def decode_rating_messages(messages: DataFrame) -> DataFrame:
    """Topic rows to the seven rating fields as text; a non-object value gives all nulls."""
    keep = ["log_partition", "log_offset"]
    return _top_fields(messages, RATING_COLUMNS, keep).select(
        *keep, *[F.when(F.col("parsed"), _text(c)).alias(c) for c in RATING_COLUMNS])


def typed_rating_messages(messages: DataFrame) -> DataFrame:
    """Decoded rating messages with rating double, review_time bigint, review_length int."""
    typed = {"rating": parse_double, "review_time": parse_long, "review_length": parse_int}
    columns = [typed[c](c).alias(c) if c in typed else F.col(c) for c in RATING_COLUMNS]
    return computed(decode_rating_messages(messages), columns, ["log_partition", "log_offset"])


def _normal_columns(now_epoch: int) -> dict[str, tuple[list[str], Column]]:
    """Each normalised column with the fields that it reads."""
    def present(field):
        zero = _is_number(field) & (_text(field).try_cast("double") == 0)
        return (F.col(f"_{field}") != "") & ~F.coalesce(zero, F.lit(False))

    def text_or_empty(field):
        return F.when(present(field), strip_or_empty(_text(field))).otherwise(F.lit(""))

    def number(field, read, kind):
        # Numbers may have an exponent, which texts may not.
        exact = read(_text(field))
        return F.coalesce(exact, F.when(_is_number(field), _text(field).try_cast("double").try_cast(kind)))

    def epoch(field):
        return F.when(present(field), number(field, parse_long, "bigint"))

    today = F.date_format(F.timestamp_seconds(F.lit(now_epoch)), "yyyy-MM-dd")
    sent = F.coalesce(epoch("event_time"), epoch("review_time"))
    source = strip_or_empty(_text("source"))
    return {
        "event_id": (["event_id"], _text("event_id")),
        "user_id": (["user_id"], text_or_empty("user_id")),
        "meal_id": (["meal_id"], text_or_empty("meal_id")),
        "rating": (["rating"], F.when(present("rating"), number("rating", parse_double, "double"))
                   .otherwise(F.lit(0.0))),
        "review": (["review"], text_or_empty("review")),
        "review_date": (["review_date"], F.when(present("review_date"), _text("review_date")).otherwise(today)),
        "review_time": (["event_time", "review_time"], F.coalesce(sent, F.lit(now_epoch).cast("bigint"))),
        "source": (["source"], F.when(source == "", F.lit(DEFAULT_SOURCE)).otherwise(source)),
        "event_epoch": (["event_time", "review_time"], sent),
    }


# What window statistics read of a message.
WINDOW_COLUMNS = ("meal_id", "rating", "event_epoch")


def normalize_events(messages: DataFrame, now_epoch: int, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Every review message as the consumer reads it, plus the fields windows need.

    Ids and review: stripped text, missing giving ''. rating: the number or decimal text,
    missing giving 0 and unreadable text null. review_time: first non-missing of
    event_time, review_time, ``now_epoch``. review_date: missing gives now's date. source:
    stripped, missing or blank giving 'replay'. Non-objects have ``parsed`` false and null
    fields. Also returns ``event_epoch`` (event_time, else the sent review_time, else null).
    "Missing" is absent, JSON null, empty text or a numeric 0.

    ``columns`` names the derived columns that are wanted, so that only their fields are read.
    """
    every = _normal_columns(now_epoch)
    wanted = {name: every[name] for name in columns or every}
    fields = sorted({field for reads, _ in wanted.values() for field in reads})
    keep = ["log_partition", "log_offset", "log_time", "value"]
    return computed(_top_fields(messages, fields, keep),
                     [F.when(F.col("parsed"), column).alias(name) for name, (_, column) in wanted.items()],
                     [*keep, "parsed"])


NORMALIZED_COLUMNS = ["log_partition", "log_offset", "log_time", "parsed", "event_id", "user_id", "meal_id",
                      "rating", "review", "review_date", "review_time", "source"]


def reject_reason() -> Column:
    """Why a normalised message cannot be stored, or null when it can."""
    r = F.col("rating")
    return (F.when(~F.col("parsed"), F.lit("malformed_json"))
            .when((F.col("user_id") == "") | (F.col("meal_id") == ""), F.lit("missing_id"))
            .when(r.isNull(), F.lit("bad_rating"))
            .when(~(r.between(1.0, 5.0) & ~F.isnan(r)), F.lit("rating_out_of_range")))


def split_events(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): every message lands in exactly one; rejects carry a reason."""
    tagged = normalized.withColumn("reason", reject_reason())
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def window_inputs(normalized: DataFrame) -> DataFrame:
    """Messages usable for window stats: a non-empty meal_id and a rating in [1, 5]."""
    r = F.col("rating")
    return normalized.filter(F.col("parsed") & (F.col("meal_id") != "") & r.between(1.0, 5.0) & ~F.isnan(r))


# --- producing -------------------------------------------------------------------------

REPLAY_ORDER = ("review_time", "user_id", "meal_id", "rating", "review_date", "review", "review_length")


def backfill_events(ratings: DataFrame, now_epoch: int, order_by: tuple[str, ...] = REPLAY_ORDER,
                    limit: int = 0) -> DataFrame:
    """Rating export rows as replayed review events.

    Rows are numbered 1, 2, ... by the columns ``order_by`` and then all others, ascending (nulls
    first), before any row is dropped, so dropped rows leave gaps. Of these, the first ``limit`` are
    replayed, or all if it is 0. Text is stripped; missing values take defaults from ``now_epoch``;
    rows with an empty id or a rating at most 0 are dropped (ratings above 5 and NaN pass).
    """
    order = [F.col(c).asc_nulls_first() for c in dict.fromkeys([*order_by, *REPLAY_ORDER])]
    numbered = number_rows(ratings.select(*RATING_COLUMNS), order, "_seq", start=1, spread_ties=True)
    if limit:
        numbered = numbered.filter(F.col("_seq") <= limit)
    now_ts = F.timestamp_seconds(F.lit(now_epoch))
    review = strip_or_empty("review")
    length = F.col("review_length")
    events = numbered.select(
        F.concat(F.lit("replay-"), F.col("_seq").cast("string"), F.lit(f"-{now_epoch}")).alias("event_id"),
        F.lit(REPLAY_SOURCE).alias("source"),
        strip_or_empty("user_id").alias("user_id"),
        strip_or_empty("meal_id").alias("meal_id"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        review.alias("review"),
        F.when(length.isNull() | (length == 0), F.length(review)).otherwise(length).cast("int").alias("review_length"),
        F.when(F.col("review_date").isNull() | (F.col("review_date") == ""),
               F.date_format(now_ts, "yyyy-MM-dd")).otherwise(F.col("review_date")).alias("review_date"),
        F.when(F.col("review_time").isNull() | (F.col("review_time") == 0), F.lit(now_epoch).cast("bigint"))
        .otherwise(F.col("review_time")).alias("review_time"),
        F.lit(now_epoch).cast("bigint").alias("event_time"),
        F.date_format(now_ts, "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"),
    )
    r = F.col("rating")
    return events.filter((F.col("user_id") != "") & (F.col("meal_id") != "") & (F.isnan(r) | (r > 0)))


def form_rating(col: str = "rating") -> Column:
    """Form text to a rating: full-width digits allowed; empty or unreadable gives 0."""
    return F.coalesce(parse_double(fullwidth_to_ascii(F.col(col))), F.lit(0.0))


def order_check(forms: DataFrame, history: DataFrame) -> DataFrame:
    """Per form: stripped meal_id and whether (user_id, meal_id) is in the order history.

    The history is reduced to distinct pairs and joined by key; an empty meal_id never
    matches.
    """
    pairs = history.select("user_id", F.col("meal_id").alias("_meal")).distinct() \
        .withColumn("_ordered", F.lit(True))
    stripped = forms.withColumn("meal_id", strip_or_empty("meal_id"))
    joined = stripped.join(pairs, (stripped.user_id == pairs.user_id) & (stripped.meal_id == pairs._meal)
                           & (stripped.meal_id != ""), "left")
    return joined.select(stripped["*"], F.coalesce("_ordered", F.lit(False)).alias("has_ordered"))


def submission_events(forms: DataFrame, history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every review form with its status and, if accepted, the review event it becomes.

    Status is the first that applies: missing_meal_id, rating_out_of_range, not_ordered,
    else accepted. Rejected rows carry null event columns. ``keep`` names further columns of the forms
    to return.
    """
    checked = order_check(forms, history)
    rating = form_rating("rating")
    status = (F.when(F.col("meal_id") == "", F.lit("missing_meal_id"))
              .when(~(rating.between(1.0, 5.0) & ~F.isnan(rating)), F.lit("rating_out_of_range"))
              .when(~F.col("has_ordered"), F.lit("not_ordered"))
              .otherwise(F.lit("accepted")))
    t = F.unix_seconds(F.col("submitted_at"))
    ok = F.col("status") == "accepted"
    staged = checked.withColumn("status", status).withColumn("_t", t).withColumn("_rating", rating) \
        .withColumn("_review", strip_or_empty("review"))
    return staged.select(
        "request_id", "status",
        F.when(ok, F.concat_ws("-", F.lit("web"), F.col("user_id"), F.col("meal_id"),
                               F.col("_t").cast("string"))).alias("event_id"),
        F.when(ok, F.lit(FORM_SOURCE)).alias("source"),
        "user_id", "meal_id",
        F.col("_rating").alias("rating"),
        F.col("_review").alias("review"),
        F.when(ok, F.date_format(F.col("submitted_at"), "yyyy-MM-dd")).alias("review_date"),
        F.when(ok, F.col("_t")).alias("review_time"),
        F.when(ok, F.col("_t")).alias("event_time"),
        *keep,
    )


def rating_messages(ratings: DataFrame) -> DataFrame:
    """Each rating row as a JSON object whose seven fields are all text ('' for null)."""
    text = {c: F.col(c).cast("string") for c in RATING_COLUMNS} | {"rating": decimal_text("rating")}
    fields = [F.coalesce(text[c], F.lit("")).alias(c) for c in RATING_COLUMNS]
    return ratings.select(F.to_json(F.struct(*fields)).alias("value"))


def event_messages(events: DataFrame, columns: list[str]) -> DataFrame:
    """Each event as a JSON object with every field, nulls written as JSON null."""
    return events.select("event_id", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))
