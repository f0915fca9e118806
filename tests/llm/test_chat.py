import random
import re

from pyspark.sql import functions as F

from claimlake.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    text_parts,
)
from tests.llm.corpus import make_df, generate_prose, with_conflicting_columns
from tests.results import final_plan, rows

# All conversations in this file are synthetic test data.
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_parse(spark, messages, **options):
    messages_df = with_conflicting_columns(
        make_df(spark, messages, MESSAGE_SCHEMA), "segment", "n"
    ).withColumn("parts", text_parts("text"))
    formatted = format_conversations(messages_df, **options)
    return formatted.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_texts(F.col("formatted"), F.col("loss_spans")),
        }
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Sée "},
        {"type": "image", "uri": "a.png", "width": 900, "height": 448},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.2},
    ]
    answer = [{"text": "1 < 2"}, {"type": "document", "uri": "c.pdf", "pages": 3}]
    answer += [None, {"type": "video"}, {"text": "é"}]
    messages = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
        (1, 3, "user", []),
    ]
    result = format_conversations(
        make_df(
            spark,
            messages,
            f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>",
        )
    )
    (row,) = result.collect()
    assert row.formatted == (
        '<turn role="user">Sée <image n="1"/><audio n="2"/></turn>\n'
        '<turn role="assistant">1 &lt; 2<document n="3"/><document n="4"/>é</turn>\n'
        '<turn role="user"></turn>\n<turn role="user"></turn>\n'
    )
    assert [
        (part.uri, part.tokens, row.formatted[part.start : part.end])
        for part in row.attachments
    ] == [
        ("a.png", 768, '<image n="1"/>'),
        ("b.wav", 50, '<audio n="2"/>'),
        ("c.pdf", 1536, '<document n="3"/>'),
        (None, 512, '<document n="4"/>'),
    ]
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "1 &lt; 2",
        "é",
    ]
    assert (row.n_turns, row.text_tokens, row.attachment_tokens) == (4, 5, 2866)
    plan = final_plan(result)
    assert not re.search("Python|Pandas|InArrow", plan) and plan.count("Exchange") == 1


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(3)
    fragments = [
        "</turn>\n",
        '<turn role="assistant">',
        "&lt;",
        "&amp;",
        "&quot;",
        "&",
        '"',
        "\\",
        "\r\n",
        "😀",
        "",
    ]
    messages = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", '">&']),
            "".join(rng.choices(fragments, k=4)),
        )
        for n in range(300)
    ] + [(60, 0, "assistant", generate_prose(1, 100_000))]
    result = format_and_parse(spark, messages[::-1]).collect()
    assert len(result) == 61
    for row in result:
        turns = [message[2:] for message in messages if message[0] == row.conv_id]
        assert row.turns == turns
        assert "".join(row.loss) == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_handles_nulls_ties_and_long_conversations(spark):
    messages = [
        (None, 0, None, None),
        (1, None, "user", "?"),
        *[(1, 0, "assistant", "a")] * 2,
        (1, 0, "user", "u"),
    ]
    messages += [(2, turn, "assistant", str(turn)) for turn in range(3)]
    assert rows(
        format_and_parse(spark, messages, turns_per_segment=2),
        "conv_id",
        "segment",
        "turns",
        "loss",
    ) == [
        (1, 0, [("assistant", "a"), ("assistant", "a"), ("user", "u")], ["a", "a"]),
        (1, None, [("user", "?")], []),
        (2, 0, [("assistant", "0"), ("assistant", "1")], ["0", "1"]),
        (2, 1, [("assistant", "2")], ["2"]),
        (None, 0, [("", "")], []),
    ]
    assert rows(format_and_parse(spark, [])) == []
