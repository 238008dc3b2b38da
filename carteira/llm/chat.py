"""Chat transcripts from every participant's point of view.

For each participant of a conversation the dialogue is rendered once with that
speaker as the assistant and all others as named users.  Masks mark what a model
learns to say: the contents and end marks of the assistant's own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.ranking import running_totals

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
RENDERED = "conv_id long, speaker string, part long, text string, learn array<struct<start:long,end:long>>"


def escaped(text: str) -> str:
    """The text with turn marks of its own made harmless."""
    return text.replace("<|im_", "<| im_")


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The dialogue with ``speaker`` as assistant, and the spans to learn from."""
    text, learn, length = [], [], 0
    for turn in turns:
        own, name = turn["speaker"] == speaker, escaped(turn["speaker"]).replace("\n", " ")
        role = "system" if turn["speaker"] == "system" else "assistant" if own else f"user name={name}"
        head, body = f"{TURN_START}{role}\n", f"{escaped(turn['text'])}{TURN_END}"
        if own:
            learn.append({"start": length + len(head), "end": length + len(head) + len(body)})
        text += head, body, "\n"
        length += len(head) + len(body) + 1
    return "".join(text), learn


def rotate_perspectives(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """(conv_id, speaker, part, text, learn) for every conversation and participant.

    ``turns`` has conv_id, turn, role (the speaker) and text.  System turns set
    the scene and are nobody's perspective.  Turns are ordered by number, then
    speaker and text; turns without a number come first.  A null speaker is
    called ``unknown`` and a null text is empty.  A repeated turn of one number
    counts once; turns without a number are all kept.  ``part`` numbers stretches
    of ``part_turns`` turns, so that a conversation of any length is rendered piece
    by piece; the pieces joined in order are the whole dialogue.
    """
    said = turns.groupBy(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).agg(F.count(F.lit(1)).alias("times"))
    said = said.withColumn("times", F.when(F.col("turn").isNull(), F.col("times")).otherwise(1))
    placed = running_totals(said.select("conv_id", F.struct("turn", "speaker", "text").alias("said"), "times"), ["conv_id"], "said", ["times"])
    through = F.col("_through_times")
    numbered = placed.select("conv_id", "said", F.explode(F.sequence(through - F.col("times"), through - 1)).alias("place"))
    parts = numbered.groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(F.sort_array(F.collect_list(F.struct("place", "said"))).alias("turns"))
    parts = parts.withColumn("turns", F.col("turns.said"))
    people = said.where("speaker <> 'system'").select(F.col("conv_id").alias("_conv_id"), F.col("speaker")).distinct()
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).select("conv_id", "speaker", "part", "turns")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rendered = [render(turns.as_py(), speaker.as_py()) for turns, speaker in zip(batch["turns"], batch["speaker"], strict=True)]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "speaker": batch["speaker"],
                    "part": batch["part"],
                    "text": pa.array([text for text, _ in rendered], pa.string()),
                    "learn": pa.array([learn for _, learn in rendered], kind),
                }
            )

    return views.mapInArrow(write, RENDERED)
