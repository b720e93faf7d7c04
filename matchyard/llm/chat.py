"""Chat formatting by prefix-target expansion: one training example per assistant reply."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.llm.columns import null_to_empty
from matchyard.runtime import shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for formatting a turn as `opening`, role, `divider`, text and `closing`.

    To prevent turn injection, the `<` of any marker inside a role or text is escaped as `&lt;`. An
    `&` that would be ambiguous when unescaping is escaped as `&amp;`. All other text is unchanged.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[\w/|-]+>", tag) for tag in markers
        ):
            raise ValueError(
                f"markers must be three different tags such as <turn>, not {markers}"
            )

    def escape(self, text: Column) -> Column:
        tag_pattern = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        amp_escaped = F.regexp_replace(text, "&(?=amp;|lt;)", "&amp;")
        return F.regexp_replace(amp_escaped, f"<(?={tag_pattern})", "&lt;")

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def parse(self, transcript: Column | str) -> Column:
        """Parse a formatted transcript into an array of (`role`, `text`) structs."""

        def extract_between(start_marker: str, end_marker: str) -> Column:
            pattern = f"(?s){re.escape(start_marker)}(.*?){re.escape(end_marker)}"
            return F.transform(
                F.regexp_extract_all(transcript, F.lit(pattern)), self.unescape
            )

        return F.zip_with(
            extract_between(self.opening, self.divider),
            extract_between(self.divider, self.closing),
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """Expand `turns(conv_id, turn, role, text)` into one example per trainable turn.

    An example's `text` holds the conversation's first `n_turns` turns and ends with the target
    reply. The loss span, code points `loss_start` to `loss_end` (zero-based, end-exclusive), covers
    only the reply text, without the closing marker. With `keep_unanswered`, a conversation that does
    not end in a reply gets an extra example with an empty loss span, so that no turn is dropped.

    A conversation must fit in a single row, as its last example does. The total size of its examples
    is quadratic in its length, so a conversation with more than `examples_per_task` examples is
    distributed across tasks and flagged as `split`.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    then text, and duplicate rows become duplicate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces no examples.
    """
    conversations = _format_transcripts(
        turns, template, trainable_role, keep_unanswered
    )
    needs_split = F.size("targets") > examples_per_task
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(examples_per_task))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("targets", start, examples_per_task)
    )
    indexed_chunks = F.posexplode(chunks).alias("portion", "targets")
    transcript_prefix = F.left("transcript", F.element_at("targets", -1)["end"])
    repartitioned_chunks = (
        conversations.filter(needs_split)
        .select("conv_id", "transcript", "last_target", indexed_chunks)
        .withColumn("transcript", transcript_prefix)
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "portion")
    )
    return _explode_examples(conversations.filter(~needs_split), False).unionByName(
        _explode_examples(repartitioned_chunks, True)
    )


def reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation as a trainer would see it, using only its examples.

    Returns the `turns` of the longest example, all trainable text in order as `loss_text`, and
    `n_examples` with their total `formatted_chars`.
    """
    loss_text = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")

    def aggregate_examples(df: DataFrame) -> DataFrame:
        projected = df.select(
            "conv_id",
            F.struct("n_turns", template.unescape(loss_text).alias("text")).alias(
                "reply"
            ),
            F.when(F.col("is_last"), F.col("text")).alias("longest"),
            F.length("text").alias("chars"),
        )
        return projected.groupBy("conv_id").agg(
            template.parse(F.max("longest")).alias("turns"),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "loss_text"
            ),
            F.count("*").alias("n_examples"),
            F.sum("chars").alias("formatted_chars"),
        )

    # Unsplit examples are still co-located, so aggregating them separately avoids shuffling them.
    return aggregate_examples(examples.filter("NOT split")).unionByName(
        aggregate_examples(examples.filter("split"))
    )


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, trainable_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect its `targets`, the turns at which examples end."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    header = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.divider)
    )
    formatted_turn = F.concat(header, template.escape(text), F.lit(template.closing))
    is_reply = role == trainable_role
    loss_end = F.col("end") - len(template.closing)
    turns_with_offsets = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("formatted", formatted_turn)
        .withColumn("n_turns", F.count("*").over(cumulative_window))
        .withColumn("end", F.sum(F.length("formatted")).over(cumulative_window))
    )
    target = F.struct(
        "n_turns",
        "end",
        (
            loss_end - F.when(is_reply, F.length(template.escape(text))).otherwise(0)
        ).alias("start"),
        loss_end.alias("stop"),
    )
    replies = F.sort_array(F.collect_list(F.when(is_reply, target)))
    targets = (
        F.array_union(replies, F.array(F.max(target))) if keep_unanswered else replies
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript"),
        targets.alias("targets"),
        F.array_max(targets["n_turns"]).alias("last_target"),
    )


def _explode_examples(conversations: DataFrame, is_split: bool) -> DataFrame:
    return conversations.withColumn("target", F.explode("targets")).selectExpr(
        "conv_id",
        "target.n_turns",
        "left(transcript, target.end) AS text",
        "target.start AS loss_start",
        "target.stop AS loss_end",
        "target.n_turns = last_target AS is_last",
        f"{is_split} AS split",
    )
