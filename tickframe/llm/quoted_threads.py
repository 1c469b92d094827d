"""Conversations from messages that quote each other.

Mail replies repeat what they answer behind ``>`` marks, one per level. Each
line is parsed into its quote level and text. Whole passages and single lines
are hashed (white space and case aside), and the origin of a quoted one is the
latest earlier message of the mailbox that wrote it. A reply answers the message
that is the origin of most of its first-level quotes, by length; a whole passage
outweighs its lines. Where no first-level quote has an origin, deeper ones count.
Following the answers up to the first message gives the conversation and a
message's turn in it; quotes, blank lines at the start and white space at the end
are left out of the text.

Each quote meets only its single origin, found in sorted order, however many
messages wrote or quoted the same. Null texts are empty messages without quotes; a message that quotes
nothing known starts a conversation. Rows without ``message_id`` are left out,
and of rows with the same mailbox and id the first by time and text counts. A
null mailbox is one of its own. Loops can't arise, as answers go back in time,
then id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.workspace import materialize

#: Quote marks with the space that belongs to them; other indentation is text.
_MARKS = r"^(?:\\s*>)+ ?"
_ATTRIBUTION = r"^(?:On|Am|Le|El)\\s.{0,200}(?:wrote|schrieb|écrit|escribió)\\s?:\\s*$"


def parsed_lines(messages: DataFrame) -> DataFrame:
    """Adds ``lines``: the quote level and text of every line."""
    line = f"""named_struct(
        'level', length(regexp_replace(regexp_extract(x, '{_MARKS}', 0), '[^>]', '')),
        'text', regexp_replace(x, '{_MARKS}', ''))"""
    return messages.withColumn("lines", F.expr(f"transform(split(coalesce(text, ''), '\\n'), x -> {line})"))


def passages(parsed: DataFrame) -> DataFrame:
    """The ``level``, ``hash`` and ``length`` of all that a message may be quoted
    by: each line, each run of lines of one level, and all lines of a level, which
    answers between them may have parted."""
    plain = "lower(trim(regexp_replace(l.text, '\\\\s+', ' ')))"
    said = f"filter(transform(lines, l -> struct(l.level, if(l.text RLIKE '{_ATTRIBUTION}', '', {plain}) AS text)), l -> l.text <> '')"
    joined = "array_join(transform({}, l -> l.text), '\\n')"
    starts = "filter(transform(said, (l, i) -> if(l.level <=> get(said, i - 1).level, 0, i + 1)), i -> i > 0)"
    runs = f"transform(starts, (s, k) -> struct(said[s - 1].level, {joined.format('slice(said, s, coalesce(get(starts, k + 1), size(said) + 1) - s)')} AS text))"
    levels = f"transform(array_distinct(said.level), v -> struct(v AS level, {joined.format('filter(said, l -> l.level = v)')} AS text))"
    rows = parsed.selectExpr("box", "message_id", "sent", f"{said} AS said").selectExpr("*", f"{starts} AS starts")
    every = rows.select("box", "message_id", "sent", F.explode(F.expr(f"array_distinct(concat(said, {runs}, {levels}))")).alias("p"))
    return every.selectExpr("box", "message_id", "sent", "p.level", "unhex(md5(p.text)) AS hash", "length(p.text) AS length")


def quote_origins(written: DataFrame) -> DataFrame:
    """The quotes among ``passages`` with their ``origin``, the time and id of the
    latest earlier message that wrote the same.

    Rows are sorted over all tasks; a passage that fills several tasks takes its
    origin from its own part or else from the parts before."""
    # A message's quotes come before its own words, so it is no origin of itself.
    order = ["sent", "message_id", "own"]
    placed = written.withColumn("own", F.expr("level = 0")).repartitionByRange("box", "hash", *order)
    placed = materialize(placed.withColumn("part", F.spark_partition_id()))
    author = F.expr("if(own, struct(sent, message_id), NULL)")
    before = (Window.unboundedPreceding, -1)
    here = F.last(author, ignorenulls=True).over(Window.partitionBy("box", "hash", "part").orderBy(*order).rowsBetween(*before))
    parts = placed.groupBy("box", "hash", "part").agg(F.max(author).alias("latest"), F.max(F.expr("NOT own")).alias("quoted"))
    earlier = F.last("latest", ignorenulls=True).over(Window.partitionBy("box", "hash").orderBy("part").rowsBetween(*before))
    parts = parts.withColumn("earlier", earlier).where("quoted AND earlier IS NOT NULL").select("box", "hash", "part", "earlier")
    quotes = placed.withColumn("here", here).where("NOT own").join(parts, ["box", "hash", "part"], "left")
    return quotes.withColumn("origin", F.coalesce("here", "earlier")).where("origin IS NOT NULL")


def link_replies(messages: DataFrame) -> DataFrame:
    """Links ``messages(mailbox, message_id, sent, role, text)``.

    Returns ``mailbox``, ``message_id``, ``conversation_id`` (its first
    message), ``parent_id``, ``turn`` (0 for the first message), ``role`` and
    the ``text`` without quotes."""
    known = messages.where("message_id IS NOT NULL").selectExpr(
        "coalesce(concat('=', mailbox), '') AS box", "mailbox", "message_id", "sent", "role", "text"
    )
    first = known.groupBy("box", "message_id").agg(F.min(F.struct("sent", "text", "role", "mailbox")).alias("m")).select("box", "message_id", "m.*")
    parsed = materialize(parsed_lines(first).drop("text"))
    votes = quote_origins(passages(parsed)).groupBy("box", "message_id", "level", "origin").agg(F.sum("length").alias("votes"))
    best = F.max(F.struct(-F.col("level"), "votes", "origin"))
    answers = votes.groupBy("box", "message_id").agg(best.getField("origin").getField("message_id").alias("parent_id"))

    # Each turn doubles the distance to the ancestor that a message points at.
    # Messages that have found their first one are left out, as a long thread has many.
    linked = parsed.select("box", "message_id").join(answers, ["box", "message_id"], "left")
    paths = materialize(linked.selectExpr(
        "box", "message_id", "parent_id", "coalesce(parent_id, message_id) AS top", "if(parent_id IS NULL, 0L, 1L) AS turn", "parent_id IS NULL AS done"
    ))
    while not (searching := paths.where("NOT done")).isEmpty():
        above = paths.selectExpr("box", "message_id AS top", "top AS higher", "turn AS more").where("more > 0")
        further = searching.join(above, ["box", "top"], "left").selectExpr(
            "box", "message_id", "parent_id", "coalesce(higher, top) AS top", "turn + coalesce(more, 0L) AS turn", "higher IS NULL AS done"
        )
        paths = materialize(paths.where("done").unionByName(further))

    own = f"array_join(transform(filter(lines, l -> l.level = 0 AND NOT l.text RLIKE '{_ATTRIBUTION}'), l -> l.text), '\\n')"
    texts = parsed.selectExpr("box", "mailbox", "message_id", "role", f"regexp_replace({own}, '^(?:[ \\\\t\\\\r]*\\n)+|\\\\s+$', '') AS text")
    return texts.join(paths, ["box", "message_id"]).selectExpr("mailbox", "message_id", "top AS conversation_id", "parent_id", "turn", "role", "text")


def chat_turns(linked: DataFrame) -> DataFrame:
    """Adds ``formatted``: each message as one turn of a chat transcript."""
    return linked.withColumn("formatted", F.expr("concat('<|', coalesce(role, 'user'), '|>\\n', text, '\\n')"))
