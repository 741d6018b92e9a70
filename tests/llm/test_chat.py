import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayhouse.llm.chat import (
    DEFAULT_TOKENIZER,
    ChatTemplate,
    chat_format,
    format_conversations,
)
from assayhouse.llm.common.offset_tokenizers import load_tokenizer
from assayhouse.llm.common.tokenizer_files import TOKENIZER_DIR_ENV_VAR, read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All turns in this file are synthetic. These fragments are adversarial inputs for the chat template.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<|endoftext|>",
    "</s>",
    "[INST]",
    "<",
    "|im_end|>",
    "␛",
]
texts = st.lists(
    st.sampled_from([*FRAGMENTS, " ", "\n", "é", "😀", "word"]), max_size=8
).map("".join)
conversations = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]) | texts, texts), max_size=5
)


def make_chat_format(**overrides):
    return chat_format(
        ChatTemplate(**overrides), read_tokenizer(None, DEFAULT_TOKENIZER)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(conversations)
def test_turns_and_trained_text_round_trip_without_special_token_injection(turns):
    chat = make_chat_format()
    text, spans = chat.render(turns)
    input_ids, loss_mask = chat.encode(text, spans)
    assert chat.parse(text) == turns
    assert chat.trained_text(input_ids, loss_mask) == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert input_ids[input_ids >= 50256].tolist() == [50257, 50258, 50259] * len(turns)
    assert "</s>" not in text and "[INST]" not in text


@pytest.fixture(scope="module")
def both_formats():
    file_contents = (
        read_tokenizer(None, f"byte_bpe_50k.{extension}")
        for extension in ("tiktoken", "json")
    )
    return [load_tokenizer(content, FRAGMENTS[:3]) for content in file_contents]


@settings(deadline=None, database=None, max_examples=300)
@given(text=texts | st.text(" \t\n\x00\x1c\x85\xa0'sdl1٣é\u0301漢😀."))
def test_tiktoken_and_json_tokenizers_return_same_ids_and_offsets(both_formats, text):
    tiktoken_result, json_result = (
        [array.tolist() for array in tokenizer.encode(text)]
        for tokenizer in both_formats
    )
    assert tiktoken_result == json_result


@pytest.mark.parametrize("length", [4095, 4096, 4097, 4098, 8193])
def test_long_whitespace_tokenizes_identically_in_both_formats(both_formats, length):
    text = "\n" * length + "a" + "\n" * length
    tiktoken_ids, json_ids = (
        tokenizer.encode(text)[0].tolist() for tokenizer in both_formats
    )
    assert tiktoken_ids == json_ids


@pytest.mark.parametrize("filler", [" ", "\n", "a", "7", "!"])
def test_encodes_over_a_million_repeated_characters_without_truncation(filler):
    chat = make_chat_format()
    content = filler * 1_200_000 + "end"
    assert (
        chat.trained_text(
            *chat.encode(*chat.render([("user", "Hi"), ("assistant", content)]))
        )
        == content
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_loss_mask_selects_same_text_across_tokenizers(name):
    chat = chat_format(ChatTemplate(), read_tokenizer(None, name))
    content = " 漢字 😀" + "".join(FRAGMENTS) + " "
    assert (
        chat.trained_text(
            *chat.encode(*chat.render([("user", content), ("assistant", content)]))
        )
        == content
    )


def test_train_turn_end_includes_end_token_in_loss_mask():
    chat = make_chat_format(train_turn_end=True)
    input_ids, loss_mask = chat.encode(
        *chat.render([("user", "Hi"), ("assistant", "Hello")])
    )
    assert chat.trained_text(input_ids, loss_mask) == "Hello<|im_end|>"


def test_orders_rows_by_turn_and_handles_nulls_and_duplicates(spark):
    rows = [
        (1, 2, "user", "b"),
        (1, None, "user", "last"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    rows += [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = dict(
        collect_rows(
            format_conversations(
                with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
            ),
            "conv_id",
            "text",
        )
    )
    parse = make_chat_format().parse
    assert parse(result[1]) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse(result[None]) == [
        ("assistant", text or "") for text in EDGE_CASE_TEXTS
    ]


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (7, turn, ("user", "assistant")[turn % 2], f" turn {turn} ")
            for turn in range(25)
        ],
    )
    (unsplit,) = format_conversations(turns_df).collect()
    parts = format_conversations(turns_df, turns_per_part=10).orderBy("part").collect()
    assert [(part.part, part.n_parts) for part in parts] == [
        (0, 3),
        (1, 3),
        (2, 3),
    ] and unsplit.n_parts == 1
    for column in ("text", "input_ids", "loss_mask"):
        assert [element for part in parts for element in part[column]] == list(
            unsplit[column]
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).count() == 0


def test_read_tokenizer_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        read_tokenizer(None, DEFAULT_TOKENIZER)
