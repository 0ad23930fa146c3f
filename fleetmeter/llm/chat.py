"""Convert conversations into training examples, one per assistant reply.

Each turn is formatted as ``<turn><role>ROLE</role>TEXT</turn>`` followed by a newline. If a role or text contains
one of these four markers, with any number of backslashes after its "<", it is escaped with one more backslash. This
prevents content from opening or closing a turn, leaves all other text unchanged, and is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>"
_CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(?=\\*/?(?:turn|role)>)"
_EXAMPLES_PER_TASK_ROW = 16


def escape(text: Column) -> Column:
    """Escape turn and role markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped by `escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<")


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant row of `turns` (conv_id, turn, role, text), with all earlier turns as context.

    Returns conv_id, `example` (1 to n_examples), n_turns, `text`, and the loss mask as the code point range
    [`loss_start`, `loss_stop`) of `text`, covering only the last reply's text. With `keep_unanswered`, a
    conversation that does not end with a reply gets a final example with all its turns and an empty mask.

    Rows are not deduplicated. Turns are ordered by turn (nulls last), then by role and text. A null role or text
    is treated as empty, rows with a null conv_id form one conversation, and other columns are ignored.

    The final example stores its entire conversation in a single value. Output size is quadratic in conversation
    length, so the examples of a long conversation are generated across multiple tasks.
    """
    transcripts = _build_transcripts(turns, keep_unanswered).withColumn(
        "n_examples", F.size("cuts").cast("bigint")
    )
    is_long = F.col("n_examples") > _EXAMPLES_PER_TASK_ROW
    chunk_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_TASK_ROW))
    chunked_transcripts = (
        transcripts.filter(is_long)
        .select("*", F.explode(chunk_starts).alias("first"))
        .withColumn("cuts", F.slice("cuts", F.col("first"), _EXAMPLES_PER_TASK_ROW))
        .withColumn(
            "transcript",
            F.left("transcript", F.element_at("cuts", -1)["stop"].cast("int")),
        )
        .repartition("conv_id", "first")
    )
    return (
        transcripts.filter(~is_long)
        .withColumn("first", F.lit(1))
        .unionByName(chunked_transcripts)
        .select(
            "conv_id",
            "n_examples",
            "transcript",
            "first",
            F.posexplode("cuts").alias("place", "cut"),
        )
        .select(
            "conv_id",
            (F.col("first") + F.col("place")).cast("bigint").alias("example"),
            "n_examples",
            "cut.n_turns",
            F.left("transcript", F.col("cut.stop").cast("int")).alias("text"),
            "cut.loss_start",
            "cut.loss_stop",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into an array of (role, text) turns."""
    turn_pattern = f"(?s){_OPEN}(.*?){_AFTER_ROLE}(.*?){_CLOSE}"
    roles, texts = (
        F.regexp_extract_all(text, F.lit(turn_pattern), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the example texts and loss masks alone.

    n_turns and turns_sha256 (over role, newline, text, newline for each turn) come from the final example.
    loss_chars and loss_sha256 cover all trainable text in order; formatted_chars is the total length of all examples.
    """
    start = F.col("loss_start").cast("int")
    stop = F.col("loss_stop").cast("int")
    trainable_text = unescape(F.substring("text", start + 1, stop - start))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    final_example_turns = F.when(
        F.col("example") == F.col("n_examples"), parse_turns(F.col("text"))
    )
    return (
        examples.withColumn("turns", final_example_turns)
        .select(
            "conv_id",
            F.array_size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.struct("example", trainable_text.alias("text")).alias("reply"),
            F.length("text").alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            *(F.max(name).alias(name) for name in ("n_turns", "turns_sha256")),
            F.sort_array(F.collect_list("reply")).alias("replies"),
            F.sum("n_chars").alias("formatted_chars"),
        )
        .withColumn("loss_text", F.concat_ws("", "replies.text"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's full `transcript` and its example boundaries (`cuts`)."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    is_reply = F.col("role") == ASSISTANT
    loss_stop = F.col("stop") - len(_CLOSE)
    loss_start = loss_stop - F.when(is_reply, F.length("body")).otherwise(0)
    boundary = F.struct(
        "n_turns", "stop", loss_start.alias("loss_start"), loss_stop.alias("loss_stop")
    )
    ends_example = is_reply | (F.col("is_last") & F.lit(keep_unanswered))
    formatted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))[
        "written"
    ]
    return (
        turns.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn("body", escape(F.col("text")))
        .withColumn(
            "written",
            F.concat(
                F.lit(_OPEN),
                escape(F.col("role")),
                F.lit(_AFTER_ROLE),
                "body",
                F.lit(_CLOSE),
            ),
        )
        .withColumns(
            {
                "n_turns": F.row_number().over(turn_window).cast("bigint"),
                "stop": F.sum(F.length("written")).over(
                    turn_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "is_last": F.lead("role").over(turn_window).isNull(),
            }
        )
        .groupBy("conv_id")
        .agg(
            F.concat_ws("", formatted_turns).alias("transcript"),
            F.sort_array(F.collect_list(F.when(ends_example, boundary))).alias("cuts"),
        )
    )
