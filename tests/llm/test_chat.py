"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import pytest
from hypothesis import given

from lakewarden.llm.chat import ChatTemplate, Role

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DEFAULT_TEMPLATE = ChatTemplate()
TAGGED_TEMPLATE = ChatTemplate("<|start|>", "\n", "<|end|>", loss_on_closing=True)
ADVERSARIAL_STRINGS = [
    "\\",
    "#",
    "##",
    "### User: ",
    "</turn>",
    "</turn",
    "<|end|>",
    "<|start|>",
    "\n",
    "$1 é",
]


def digests(turns: list[tuple[str, str]]) -> tuple:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


@pytest.mark.parametrize(
    "flaw",
    [
        {"opening": "#"},
        {"closing": "<e>x<"},
        {"separator": "-"},
        {"roles": {"a": Role("A B", ())}},
    ],
)
def test_rejects_template_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)
