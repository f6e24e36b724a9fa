"""Formatting conversations as a prefix tree, so that shared turns are stored once.

Conversations that start with the same turns share these turns' nodes. All trees
are laid out one after another, each depth first, as one long row of tokens.
Every node knows the position its tokens have within a conversation, and which
stretches of the row a token may attend to: those of its ancestors.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.encoding import encoder
from repopulse.llm.storage import saved

#: The role whose texts are learned.
LEARNED = "assistant"
#: A turn is START, role, newline, text, END, newline.
START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

_NODES = "node binary, path array<binary>, role string, head array<int>, body array<int>, tail array<int>"


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, and any backslashes in between gain one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escaped_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _role(text: str) -> str:
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


def chat_forest(
    conversations: DataFrame, vocabulary: str, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trees, and for each conversation the node of its last turn.

    Nodes: ``node``, ``role``, ``tokens``, their place [``start``, ``end``) in the
    row, ``position`` of the first token within a conversation, ``attends`` (the
    ancestors' places; within its own the node attends causally), and
    [``learn_from``, ``learn_to``), the tokens of the node under the loss mask.
    Members: the conversation's id and ``path``, its nodes in order.

    ``conversations`` has a row per turn. Null roles and texts count as empty.
    Turns are ordered by number, then role and text, and repeated rows are turns of
    their own. Rows without a conversation id can't be put together, so each is a
    conversation.
    """
    c = conversations
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    single = F.when(F.col(conv_column).isNull(), F.monotonically_increasing_id()).alias("single")
    turns = c.groupBy(F.col(conv_column).alias("conv"), single).agg(
        F.array_sort(F.collect_list(F.struct(F.col(turn_column).alias("turn"), text(role_column).alias("role"), text(text_column).alias("text")))).alias("turns")
    ).drop("single")
    conv_type = turns.schema["conv"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, roles, texts = [], [], []
            for turns in batch.column("turns").to_pylist():
                node, path = b"", []
                for turn in turns:
                    role, text = turn["role"].encode(), turn["text"].encode()
                    node = hashlib.blake2b(node + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                    path.append(node)
                paths.append(path)
                roles.append([t["role"] for t in turns])
                texts.append([t["text"] for t in turns])
            yield pa.record_batch(
                [batch.column("conv"), pa.array(paths, pa.list_(pa.binary())), pa.array(roles, pa.list_(pa.string())), pa.array(texts, pa.list_(pa.string()))],
                ["conv", "path", "roles", "texts"],
            )

    placed = saved(turns.mapInArrow(place, f"conv {conv_type}, path array<binary>, roles array<string>, texts array<string>"), "chat-paths")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary, plain=True)
        ids = pa.list_(pa.int32())
        for batch in batches:
            heads = known.encode_batch([f"{START}{_escaped_role(r)}\n" for r in batch.column("role").to_pylist()])
            bodies = known.encode_batch([escape(t) for t in batch.column("text").to_pylist()])
            tails = known.encode_batch([f"{END}\n"] * batch.num_rows)
            yield pa.record_batch(
                [batch.column("node"), batch.column("path"), batch.column("role"), pa.array(heads, ids), pa.array(bodies, ids), pa.array(tails, ids)],
                ["node", "path", "role", "head", "body", "tail"],
            )

    turn = F.explode(F.transform("path", lambda node, i: F.struct(node.alias("node"), F.slice("path", F.lit(1), i + 1).alias("path"), F.get("roles", i).alias("role"), F.get("texts", i).alias("text"))))
    # Written down, as ordering the nodes reads them twice.
    distinct = saved(placed.select(turn.alias("t")).select("t.*").dropDuplicates(["node"]).mapInArrow(encode, _NODES), "chat-tokens")
    # A node's path sorts right before those of its descendants: sorting by path is depth first.
    sized = distinct.withColumn("size", F.size("head") + F.size("body") + F.size("tail"))
    parts = int(c.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = saved(sized.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "chat-nodes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    bases = ordered.groupBy("part").agg(F.sum("size").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    running = Window.partitionBy("part").orderBy("path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = ordered.withColumn("end", F.sum("size").over(running)).join(bases, "part").withColumn("end", F.col("base") + F.col("end"))
    laid = saved(laid.withColumn("start", F.col("end") - F.col("size")).drop("part", "base", "size"), "chat-layout")

    places = laid.select(F.col("node").alias("ancestor"), F.struct("start", "end").alias("place"))
    above = (
        laid.select("node", F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("ancestor"))
        .join(places, "ancestor").groupBy("node").agg(F.array_sort(F.collect_list("place")).alias("attends"))
    )
    learned = F.col("role") == LEARNED
    nodes = (
        laid.join(above, "node", "left")
        .withColumn("attends", F.coalesce("attends", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")))
        .select(
            "node", "role", F.concat("head", "body", "tail").alias("tokens"), "start", "end",
            F.aggregate("attends", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"]).alias("position"), "attends",
            F.when(learned, F.size("head")).otherwise(0).alias("learn_from"),
            F.when(learned, F.size("head") + F.size("body")).otherwise(0).alias("learn_to"),
        )
    )
    return saved(nodes, "chat-tree"), placed.select(F.col("conv").alias(conv_column), "path")


def read_conversations(nodes: DataFrame, members: DataFrame, vocabulary: str, conv_column: str = "conv_id") -> DataFrame:
    """The conversations back from the tree's tokens: id, ``formatted``, ``turns`` (role, text) and ``learned`` texts."""
    steps = members.select(F.col(conv_column).alias("conv"), F.posexplode("path").alias("i", "node"))
    rows = (
        steps.join(nodes.select("node", "tokens", "learn_from", "learn_to", "role"), "node")
        .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("i", "tokens", "learn_from", "learn_to", "role"))).alias("steps"))
    )
    conv_type = rows.schema["conv"].dataType.simpleString()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary, plain=True)
        for batch in batches:
            formatted, turns, learned = [], [], []
            for steps in batch.column("steps").to_pylist():
                text = known.decode_batch([[t for s in steps for t in s["tokens"]]])[0]
                masked = [s["tokens"][s["learn_from"] : s["learn_to"]] for s in steps if s["role"] == LEARNED]
                formatted.append(text)
                turns.append([{"role": _role(role), "text": unescape(body)} for role, body in _TURN.findall(text)])
                learned.append([unescape(t) for t in known.decode_batch(masked)])
            yield pa.record_batch(
                [batch.column("conv"), pa.array(formatted, pa.string()), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string()))],
                ["conv", "formatted", "turns", "learned"],
            )

    out = rows.mapInArrow(decode, f"conv {conv_type}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")
    return out.withColumnRenamed("conv", conv_column)
