"""Reconstruct conversations from threads whose replies quote earlier messages, as on mailing lists and forums.

A line's leading ``>`` markers give its quote level. The lines and sentences at each level are normalised and hashed, so
a quote still matches after trimming, rewrapping or case changes. Each quoted passage is joined to the latest earlier
message in the thread that contains it unquoted. A message's parent is the message it quotes the most text from, at the
lowest quote level that has a match. The first reply to a message continues its conversation, and each later reply
starts a new one.

Small threads are shuffled once and joined through an in-memory hash table within a task. Large threads get the same
result from distributed joins, so no thread, conversation or frequent passage has to fit into a single task.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh64_intdigest

from roadbook.llm.corpus import text_or_empty
from roadbook.llm.running import with_exclusive_prefix_maxima
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(r"\b(?:wrote|writes):\s*$")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")
_WORD_PATTERN = re.compile(r"\w+")
_SMALL_THREAD_MESSAGES = 512
_TURNS_PER_BUCKET = 512
_MESSAGES_PER_BATCH = 256

_PASSAGE_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "size": pa.int32()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"content": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_POST_TYPE = pa.struct(dict.fromkeys(("conv_id", "turn", "hash"), pa.int64()))
_LINK_FIELDS = {"post": _POST_TYPE, "parent": _POST_TYPE}
_LINKED_SCHEMA = pa.schema(
    {
        **_LINK_FIELDS,
        "role": "string",
        "content": "string",
        "start": pa.struct(_LINK_FIELDS),
        "place": "int64",
    }
)


def build_conversations(
    messages: DataFrame,
    follow_on: bool = False,
    max_messages: int = 256,
    template: str = "<|%s|>\n%s<|end|>\n",
) -> DataFrame:
    """Build conversations from threaded ``messages`` (``conv_id``, ``turn``, ``role``, ``text``), stripping quotes.

    Each row is one zero-based ``part``, with up to ``max_messages`` messages, of the conversation starting at
    ``first_turn`` in thread ``conv_id``. If that first message is a reply, ``branches_from`` is its parent's turn.
    The ``messages`` column lists ``turn``, ``role`` and ``content`` in reply order. ``chat`` formats each role and
    content with ``template``, escaping any ``<|`` in them. See `link_replies` for further details.
    """
    linked = link_replies(messages, follow_on)
    message = struct("post.turn", "role", "content").alias("message")
    parts = linked.groupBy(
        "start", floor(col("place") / max_messages).alias("part")
    ).agg(
        sort_array(collect_list(struct("place", message)))["message"].alias("messages")
    )
    formatted = transform(
        "messages",
        lambda msg: format_string(
            template,
            _escape_special_tokens(msg.role),
            _escape_special_tokens(msg.content),
        ),
    )
    return parts.select(
        "start.post.conv_id",
        col("start.post.turn").alias("first_turn"),
        col("start.parent.turn").alias("branches_from"),
        "part",
        "messages",
        array_join(formatted, "").alias("chat"),
    )


def link_replies(messages: DataFrame, follow_on: bool = False) -> DataFrame:
    """Return each message's ``post``, ``role``, unquoted ``content`` and the ``parent`` post it replies to.

    A post is a struct of ``conv_id``, ``turn`` and a hash that breaks ties between messages with the same turn.
    ``start`` holds the post and parent of the conversation's first message, and ``place`` is the offset from it. A
    message with no matched quote has no parent, unless ``follow_on`` is set, which links it to the previous message.

    Duplicate rows count once. Null ``conv_id`` values form one thread, null turns sort first, a null role becomes
    ``unknown`` and null text is treated as empty. Messages with no unquoted text are kept. Other columns are ignored.
    """
    role = coalesce("role", lit("unknown")).alias("role")
    text = text_or_empty().alias("text")
    conv_id, turn = (
        col(name).cast("bigint").alias(name) for name in ("conv_id", "turn")
    )
    post = struct(conv_id, turn, xxhash64(role, text).alias("hash"))
    posts = messages.select(
        struct(conv_id).alias("thread"), post.alias("post"), role, text
    )
    large_threads = materialize(
        posts.groupBy("thread")
        .count()
        .where(col("count") > _SMALL_THREAD_MESSAGES)
        .drop("count")
    )

    small_thread_posts = (
        lookup_join(posts, large_threads, ["thread"], "anti", ["post"])
        .repartition("thread")
        .sortWithinPartitions("post")
    )
    linked = small_thread_posts.mapInArrow(
        partial(_link_small_threads, follow_on=follow_on),
        from_arrow_schema(_LINKED_SCHEMA),
    )
    if large_threads.isEmpty():
        return linked
    return linked.unionByName(
        _link_large_threads(
            lookup_join(posts, large_threads, ["thread"], "semi", ["post"]), follow_on
        )
    )


def _link_small_threads(
    batches: Iterator[pa.RecordBatch], follow_on: bool
) -> Iterator[pa.RecordBatch]:
    threads = groupby(
        (row.as_py() for batch in batches for row in batch.to_struct_array()),
        itemgetter("thread"),
    )
    linked = (
        message for _, rows in threads for message in _link_thread(rows, follow_on)
    )
    while chunk := list(islice(linked, _MESSAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _LINKED_SCHEMA)


def _link_thread(rows: Iterator[dict], follow_on: bool) -> Iterator[dict]:
    links = []
    source_by_passage = {}
    parent_indices = set()
    for post, (row, *_) in groupby(rows, itemgetter("post")):
        parsed, quoted_sizes = _parse_message(row["text"], follow_on), Counter()
        for passage, level, size in parsed["passages"]:
            if level and passage in source_by_passage:
                quoted_sizes[level, source_by_passage[passage]] += size
        source_by_passage.update(
            (passage, len(links))
            for passage, level, _ in parsed["passages"]
            if level == 0
        )

        *_, parent_index = max(
            ((-level, size, source) for (level, source), size in quoted_sizes.items()),
            default=[None],
        )
        link = {
            "post": post,
            "parent": links[parent_index]["post"] if quoted_sizes else None,
        }
        if quoted_sizes and parent_index not in parent_indices:
            parent_indices.add(parent_index)
            links.append(
                {
                    **link,
                    "start": links[parent_index]["start"],
                    "place": links[parent_index]["place"] + 1,
                }
            )
        else:
            links.append({**link, "start": link, "place": 0})
        yield {**links[-1], "role": row["role"], "content": parsed["content"]}


def _link_large_threads(posts: DataFrame, follow_on: bool) -> DataFrame:
    @arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_message(text.as_py(), follow_on) for text in texts],
            _PARSED_MESSAGE_TYPE,
        )

    parsed = posts.select("post", "role", parse("text").alias("parsed"))
    parsed = materialize(
        parsed.select("post", "role", "parsed.*").dropDuplicates(["post"])
    )

    passages = parsed.select("post", "post.conv_id", inline("passages"))
    bucket_expr = floor(col("post.turn") / _TURNS_PER_BUCKET)
    source_post = when(col("level") == 0, col("post"))
    # Sort quoted passages first within a message so that it never matches itself.
    with_sources = with_exclusive_prefix_maxima(
        passages,
        ["conv_id", "passage"],
        bucket_expr,
        ["post", desc("level")],
        original=source_post,
    )
    quotes = with_sources.where((col("level") > 0) & isnotnull("original"))
    quoted_sizes = quotes.groupBy("post", "level", "original").agg(
        F.sum("size").alias("size")
    )
    best_match = F.max(struct(-col("level"), "size", "original"))
    parents = materialize(
        quoted_sizes.groupBy("post").agg(best_match["original"].alias("parent"))
    )

    first_replies = parents.groupBy(col("parent").alias("previous")).agg(
        F.min("post").alias("post")
    )
    linked = parsed.drop("passages").join(parents, "post", "left")
    return linked.join(
        _compute_chain_positions(
            linked.select("post", "parent").join(first_replies, "post", "left")
        ),
        "post",
    )


def _compute_chain_positions(posts: DataFrame) -> DataFrame:
    """Return each ``post`` with the root (``start``) of its chain of ``previous`` links and its offset (``place``).

    Uses pointer doubling: each iteration doubles the distance a pointer covers. Resolved posts that are no longer
    referenced leave the active set, so the iterations needed for a long conversation do not reprocess short ones.
    """
    is_resolved = isnull("previous")
    is_referenced = isnotnull("asker")
    start = when(is_resolved, struct("post", "parent"))
    position = (~is_resolved).cast("bigint")
    active = materialize(
        posts.select("post", "previous", start.alias("start"), position.alias("place"))
    )
    finished = []
    while not active.where(~is_resolved).isEmpty():
        pointers = (
            active.where(~is_resolved)
            .select("previous", "post", "place")
            .toDF("post", "asker", "distance")
        )
        current_state = struct(
            "post", "previous", "start", "place", is_referenced.alias("needed")
        )
        total_distance = (col("place") + col("distance")).alias("place")
        descendant_state = struct(
            col("asker").alias("post"),
            "previous",
            "start",
            total_distance,
            lit(True).alias("needed"),
        )
        next_states = array_compact(
            array(
                when(is_resolved, current_state), when(is_referenced, descendant_state)
            )
        )
        updated = materialize(
            active.join(pointers, "post", "left").select(inline(next_states))
        )
        finished.append(updated.where("NOT needed").drop("needed"))
        active = updated.where("needed").drop("needed")
    return reduce(DataFrame.union, finished, active).drop("previous")


def _parse_message(text: str, follow_on: bool) -> dict:
    """Return a message's unquoted text and each passage's hash, quote level and size, dropping attribution lines."""
    blocks = [
        (level, list(lines)) for level, lines in groupby(text.split("\n"), _quote_level)
    ]
    unquoted_lines, sizes = [], {}
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, None)]):
        if next_level > level:
            while lines and not lines[-1].strip("> \t\r"):
                lines.pop()
            if lines and _ATTRIBUTION_PATTERN.search(lines[-1]):
                lines.pop()
        if level == 0:
            unquoted_lines += lines
        for passage in {*lines, *_SENTENCE_END_PATTERN.split("\n".join(lines))}:
            if normalised := " ".join(_WORD_PATTERN.findall(passage.casefold())):
                sizes[xxh64_intdigest(normalised.encode()) - 2**63, level] = len(
                    normalised
                )
    if follow_on:
        # Every message has a sentinel passage, unquoted and at the deepest level, so the fallback parent is the previous message.
        sizes[0, 0] = sizes[0, 2**31 - 1] = 0
    return {
        "content": "\n".join(unquoted_lines).strip("\r\n"),
        "passages": [(*key, size) for key, size in sizes.items()],
    }


def _quote_level(line: str) -> int:
    return _QUOTE_PREFIX_PATTERN.match(line)[0].count(">")


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
