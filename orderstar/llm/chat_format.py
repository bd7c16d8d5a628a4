r"""Build chat transcripts and loss masks from a table of turns using native Spark expressions.

    <|im_start|>user
    Hello<|im_sep|>Are you there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Consecutive turns with the same role are merged into one message, joined by a separator. Text is
escaped to prevent special token injection: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on.
Roles are URL-encoded. This lets `parse_turns` recover the input turns exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.arrays import let, running_sum

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format turns as transcripts, returning `conv_id`, `part`, `formatted` and `loss_mask`.

    The mask holds half-open spans [`start`, `end`), in code points, covering the texts of
    `loss_roles`. Part `n` starts at turn number `n * turns_per_part`, so very long conversations
    are distributed across tasks. Concatenating the parts in order gives the full transcript.

    Turns are sorted by `turn`, role and text, and duplicates are kept. Rows with a null `turn` form
    a final part whose `part` is null. Null roles and texts become empty strings, and rows with a
    null `conv_id` are grouped as one conversation.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    grouped = turns.groupBy("conv_id", part).agg(
        _merge_consecutive_turns(F.array_sort(F.collect_list(turn))).alias("messages")
    )
    rendered = grouped.withColumn("rendered", F.transform("messages", _render_message))
    return rendered.select(
        "conv_id",
        "part",
        F.array_join("rendered", "").alias("formatted"),
        _loss_mask(F.col("messages"), F.col("rendered"), loss_roles).alias("loss_mask"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a transcript into an array of (`role`, `text`) structs, one per turn."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substr(message[0], F.lit(len(START) + 1)))
        return F.transform(
            F.split(message[1], rf"\Q{SEPARATOR}\E"),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, rf"\Q{END}\E"), "")
    header_body_pairs = F.transform(messages, lambda message: F.split(message, "\n", 2))
    return F.flatten(F.transform(header_body_pairs, parse_message))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text for each span in the loss mask."""
    return let(
        formatted,
        lambda text: F.transform(
            loss_mask,
            lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
        ),
    )


def escape(text: Column) -> Column:
    """Escape `<|` and its already escaped forms with a backslash, leaving other text unchanged."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, escaped `texts`) structs."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        texts = F.array(escape(turn.text))
        merged = last.withField("texts", F.concat(last.texts, texts))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        appended = F.array_append(
            messages, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )
        return F.when(
            last.role == turn.role, F.array_append(preceding, merged)
        ).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _render_header(message: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(message.role), F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        _render_header(message), F.array_join(message.texts, SEPARATOR), F.lit(END)
    )


def _loss_mask(messages: Column, rendered: Column, loss_roles: Sequence[str]) -> Column:
    empty_spans = F.array().cast("array<struct<start:int,end:int>>")

    def get_spans(message: Column, offset: Column) -> Column:
        def add_span(spans: Column, text: Column) -> Column:
            next_start = F.try_element_at(spans, F.lit(-1)).end + len(SEPARATOR)
            start = F.coalesce(next_start, offset + F.length(_render_header(message)))
            span = F.struct(start.alias("start"), (start + F.length(text)).alias("end"))
            return F.array_append(spans, span)

        spans = F.aggregate(message.texts, empty_spans, add_span)
        return F.when(message.role.isin(*loss_roles), spans).otherwise(empty_spans)

    return let(
        running_sum(F.transform(rendered, lambda text: F.length(text))),
        lambda offsets: F.flatten(
            F.transform(
                messages, lambda message, index: get_spans(message, offsets[index])
            )
        ),
    )
