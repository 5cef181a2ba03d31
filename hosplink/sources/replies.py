"""Landed API replies: choose the reply that counts, validate it, and read its items.

The registry, detail and device collectors land one row per HTTP request with the raw XML
body. Parsing runs inside the JVM (``from_xml``).

A reply is *good* when it arrived (status and body present), the HTTP status is 200, the body
is well-formed XML whose root element is ``response`` and ``response/header/resultCode`` is
``00``. Items live under ``response/body/items/item``; each item's children are read as a map
from tag name to text, so topics with different tags share one parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The envelope every reply shares; item children are kept as tag -> text.
ENVELOPE_SCHEMA = (
    "response array<struct<header struct<resultCode string>, "
    "body struct<items struct<item array<map<string,string>>>>>>, "
    "_corrupt_record string"
)

# What may stand before the root: byte-order mark, declaration, comments, instructions, DOCTYPE.
_PROLOG = r"(?s)^\x{FEFF}?(?:<\?xml[^>]*\?>)?(?:\s+|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)*"
# A root element that closes at the end of the text, but for comments and instructions.
_CLOSED = (
    r"(?s)^(?:<([A-Za-z_][\w.:-]*)\b[^>]*>.*</\1\s*>|<[A-Za-z_][\w.:-]*\b[^>]*/>)"
    r"(?:\s+|<!--.*?-->|<\?.*?\?>)*$"
)

# Text that stands beside the tags of an item, in front of its first one or behind a later one.
_TEXT_IN_FRONT = r"(?s)(<item(?:\s[^>]*)?(?<!/)>)(?:[^<]++|<!\[CDATA\[.*?\]\]>)++"
_TEXT_BEHIND = r"(</[^>]+>|/>)\s*+[^<\s][^<]*+(?=<)"

REASONS = ("no_reply", "http_error", "unparsable", "bad_root", "api_error")


def parse_envelope(body: Column) -> Column:
    """Parse a reply body into the shared envelope struct (NULL body gives NULL)."""
    return F.from_xml(body, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"})


def with_reply_checks(df: DataFrame, body: str = "body", status: str | None = "status") -> DataFrame:
    """Add the validation columns of a reply.

    Adds ``well_formed`` (boolean), ``root`` (root element name), ``result_code``, ``items``
    (array of tag maps, NULL when absent), ``n_items`` and ``reason`` — the first failed check
    among no_reply, http_error, unparsable, bad_root and api_error, or NULL for a good reply.
    With ``status=None`` the HTTP status is ignored and only the body is judged.

    The text from the root on is parsed inside a wrapper element, which shows a second root. Text
    beside the tags of an item does not fit the envelope. Such a reply is parsed again without that
    text, so that its items keep their numbers and tags; an item of text alone has no tags. Whether
    it is well-formed is told from the whole text. Each parse sits behind a one-row generator, which
    the optimizer does not inline into the checks that read it.
    """
    b = F.col(body)
    core = df.select("*", F.explode(F.array(F.regexp_replace(b, _PROLOG, ""))).alias("_core"))
    wrapped = F.concat(F.lit("<w>"), F.col("_core"), F.lit("</w>"))
    once = F.struct(
        parse_envelope(wrapped).alias("env"),
        F.col("_core").rlike(_CLOSED).alias("closed"),
        F.regexp_extract("_core", r"^<([A-Za-z_][\w.:-]*)", 1).alias("root"),
    )
    parsed = core.select("*", F.explode(F.array(once)).alias("_p"))
    env, root = F.col("_p.env"), F.col("_p.root")
    tags_alone = F.regexp_replace(F.regexp_replace(wrapped, _TEXT_IN_FRONT, "$1"), _TEXT_BEHIND, "$1")
    anything = F.from_xml(wrapped, "response array<struct<header struct<resultCode string>>>, _corrupt_record string", {"mode": "PERMISSIVE"})
    fits = env.isNotNull() & env["_corrupt_record"].isNull()
    one = F.when(fits, F.coalesce(F.size(env["response"]), F.lit(0)) <= 1).otherwise(
        anything["_corrupt_record"].isNull() & (F.coalesce(F.size(anything["response"]), F.lit(0)) <= 1)
    )
    wf = F.coalesce(b.isNotNull() & F.col("_p.closed") & one, F.lit(False))
    fitted = F.when(fits, env).otherwise(parse_envelope(tags_alone))
    parsed = parsed.select("*", F.explode(F.array(fitted)).alias("_fitted"))
    reply = F.get(F.col("_fitted.response"), F.lit(0))
    code = F.when(F.col("_fitted._corrupt_record").isNull(), reply["header"]["resultCode"]).otherwise(
        F.get(anything["response"], F.lit(0))["header"]["resultCode"]
    )
    result_code = F.trim(code)
    items = reply["body"]["items"]["item"]
    if status is None:
        no_reply = b.isNull()
        http_error = F.lit(False)
    else:
        no_reply = F.col(status).isNull() | b.isNull()
        http_error = F.col(status) != 200
    reason = (
        F.when(no_reply, "no_reply")
        .when(http_error, "http_error")
        .when(~wf, "unparsable")
        .when(root != "response", "bad_root")
        .when(result_code.isNull() | (result_code != "00"), "api_error")
    )
    checked_items = F.when(wf & (root == "response"), items)
    return parsed.select(
        *[F.col(c) for c in df.columns],
        wf.alias("well_formed"),
        F.when(wf, root).alias("root"),
        F.when(wf, result_code).alias("result_code"),
        checked_items.alias("items"),
        F.coalesce(F.size(checked_items), F.lit(0)).alias("n_items"),
        reason.alias("reason"),
    )


def latest_reply(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the reply with the latest fetched_at, ties to the larger response_id.

    Keys and times alone tell which replies a retry has replaced, so no aggregate carries a body.
    """
    order = F.struct("fetched_at", "response_id")
    retried = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("replies"), F.max(order).alias("_latest"))
    used = df.join(retried.where("replies > 1"), keys, "left")
    used = used.where(F.col("_latest").isNull() | (order == F.col("_latest")))
    return used.select(*keys, F.coalesce("replies", F.lit(1)).alias("replies"), *columns)


def item_field(name: str) -> Column:
    """Text of one child tag of an exploded item map; NULL when the tag is missing."""
    return F.try_element_at(F.col("item"), F.lit(name))


def explode_items(df: DataFrame) -> DataFrame:
    """One row per item of a good reply, with ``item_no`` counted from 1 in document order."""
    return df.select(
        "*", F.posexplode(F.col("items")).alias("_pos", "item")
    ).withColumn("item_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def xml_records(checked: DataFrame, fields: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of the good replies of a checked frame (see ``with_reply_checks``).

    With ``fields`` each named tag becomes a text column (``''`` for an empty tag, NULL for a
    missing one); without, every child tag becomes a ``(tag, value)`` row. ``keep`` names
    request columns (the id, topic, page) carried onto every row, with ``item_no`` from 1.
    """
    items = explode_items(checked.where(F.col("reason").isNull()))
    if fields is not None:
        return items.select(*keep, "item_no", *[item_field(f).alias(f) for f in fields])
    return items.select(*keep, "item_no", F.explode(F.col("item")).alias("tag", "value"))
