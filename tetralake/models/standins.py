"""Deterministic stub models that let every job run without a model service.

They exercise batching, schemas and error handling, but do not reflect the quality of real
summaries, emails or judgements. Tokens are words delimited by ASCII whitespace.
"""

import decimal
import json
import re
from collections.abc import Callable, Mapping
from dataclasses import replace
from itertools import islice

from tetralake.models.calls import (
    ChatRequest,
    ChatResponse,
    Client,
    Model,
    RejectedRequest,
)

_WORD = re.compile(r"\S+", re.ASCII)
_AMOUNT = re.compile(r"-?\d+(\.\d+)?", re.ASCII)
_WHITE_SPACE = " \t\n\v\f\r"
_FINANCIAL_FIELDS = ("expenditures", "profits")
_MAX_INPUT_LENGTH = 2000


def _first_words(text: str, count: int, start: int = 0) -> str:
    return " ".join(word[0] for word in islice(_WORD.finditer(text, start), count))


def lead_summariser(instruction: str, words: int = 40) -> Model:
    """Create a stub that returns the first words of the prompt after `instruction`."""

    def summarise(request: ChatRequest) -> str:
        return _first_words(request.prompt, words, len(instruction))

    return Model("lead-summariser", lambda: summarise)


def skimming_summariser(context_words: int, stride: int = 10) -> Model:
    """Create a stub that returns every `stride`-th word and rejects input over `context_words`."""

    def summarise(request: ChatRequest) -> str:
        words = _WORD.findall(request.prompt)
        if len(words) > context_words:
            raise RejectedRequest(
                f"{len(words)} words exceed the context of {context_words}"
            )
        return " ".join(words[::stride])

    return Model("skimming-summariser", lambda: summarise)


def column_adder() -> Model:
    """Create a stub that sums the expenditure and profit columns of Markdown tables into JSON."""

    def sum_column(
        header: list[str], rows: list[list[str]], name: str
    ) -> decimal.Decimal | None:
        column_names = [column_name.lower() for column_name in header]
        if name not in column_names:
            return None
        column_index = column_names.index(name)
        cells = [
            row[column_index].replace(",", "")
            for row in rows
            if row[0].lower() != "total"
        ]
        amounts = [decimal.Decimal(cell) for cell in cells if _AMOUNT.fullmatch(cell)]
        return sum(amounts) if amounts else None

    def summarise_table(index: int, table: str) -> dict:
        header, _, *rows = (
            [
                cell.replace("\\|", "|").strip(_WHITE_SPACE)
                for cell in line[2:-2].split(" | ")
            ]
            for line in table.rstrip("\n").split("\n")
        )
        sums = {name: sum_column(header, rows, name) for name in _FINANCIAL_FIELDS}
        return {"table_index": index, **sums, "notes": header[0]}

    def extract(request: ChatRequest) -> str:
        tables = re.split(r"(?m)^Table \d+:\n", request.prompt)[1:]
        with decimal.localcontext(prec=decimal.MAX_PREC):
            summaries = [
                summarise_table(index, table) for index, table in enumerate(tables)
            ]
            totals = {
                f"total_{name}": sum(summary[name] or 0 for summary in summaries)
                for name in _FINANCIAL_FIELDS
            }
        return json.dumps(totals | {"table_summary": summaries}, default=float)

    return Model("column-adder", lambda: extract)


def form_letter_writer() -> Model:
    """Create a stub that returns a greeting, the context and the start of the instructions.

    It rejects missing or oversized instructions and truncates its output at `max_tokens`.
    """

    def write_email(request: ChatRequest) -> ChatResponse:
        variables = request.variables
        instructions = variables["user_instructions"]
        if instructions is None or len(instructions) > _MAX_INPUT_LENGTH:
            raise RejectedRequest("the instructions are missing or too long")
        name = _first_words(variables["contact_name"] or "", 1) or "Customer"
        email = (
            f"Dear {name},\n{variables['context']}\n{_first_words(instructions, 12)}"
        )
        input_tokens = len(request.prompt.encode().split())
        output_tokens = len(email.encode().split())
        if request.max_tokens is None or output_tokens <= request.max_tokens:
            return ChatResponse([email], "stop", input_tokens, output_tokens)
        end_offsets = [
            0,
            *(word.end() for word in islice(_WORD.finditer(email), request.max_tokens)),
        ]
        return ChatResponse(
            [email[: end_offsets[-1]]], "length", input_tokens, request.max_tokens
        )

    return Model("form-letter-writer", lambda: write_email)


def keyword_judge(keywords: Mapping[str, str]) -> Model:
    """Create a stub that passes replies with the guideline's keyword and rejects oversized ones."""

    def judge(request: ChatRequest) -> str:
        case = json.loads(request.prompt)
        if len(case["reply"]) > _MAX_INPUT_LENGTH:
            raise RejectedRequest("the reply is too long to judge")
        keyword = keywords[case["guideline"]]
        passed = keyword.encode().lower() in case["reply"].encode().lower()
        rationale = f"The reply {'contains' if passed else 'lacks'} '{keyword}'."
        return json.dumps({"rationale": rationale, "passed": passed})

    return Model("keyword-judge", lambda: judge)


def with_outage(model: Model, should_fail: Callable[[ChatRequest], bool]) -> Model:
    """Wrap `model` to simulate an outage for requests matching `should_fail`, to test restarts."""

    def connect() -> Client:
        client = model.connect()

        def send(request: ChatRequest) -> ChatResponse | str:
            if should_fail(request):
                raise ConnectionError("the model service is unavailable")
            return client(request)

        return send

    return replace(model, connect=connect)
