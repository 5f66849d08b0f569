"""Chat template for encoding a conversation turn as tokens and decoding it again."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobmill.llm.support.tokenizer import Tokenizer, count_tokens_per_text


class DecodedTurn(NamedTuple):
    role: str
    text: str
    loss_text: str
    formatted_chars: int


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `[INST]role[/INST]text</s>`, where each marker is a single control token.

    A literal marker in a role or text is escaped with a backslash after its first character, as in `<\\/s>`. A marker
    that already looks escaped gets another backslash, so escaping is reversible and leaves all other text unchanged.
    The loss mask covers the text of `trained_roles` turns, plus their end marker if `train_on_end` is set.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        reserved = {marker[:1] for marker in self.markers} | {"\\"}
        if len(set(self.markers)) < 3 or any(
            len(marker) < 2 or reserved & set(marker[1:]) for marker in self.markers
        ):
            raise ValueError(
                "Markers must differ, and hold no backslash and no marker's first character further in"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        return self._marker_starts.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._marker_starts.sub(lambda match: match[0].removesuffix("\\"), text)

    def encode(
        self, tokenizer: Tokenizer, role: str, text: str
    ) -> tuple[list[int], list[bool]]:
        """Return the token ids and loss mask for a turn."""
        role_start, role_end, turn_end = map(
            tokenizer.encoding.encode_single_token, self.markers
        )
        header = [role_start, *tokenizer.encode(self.escape(role)), role_end]
        body = tokenizer.encode(self.escape(text))
        in_loss = role in self.trained_roles
        return [*header, *body, turn_end], [False] * len(header) + [in_loss] * len(
            body
        ) + [in_loss and self.train_on_end]

    def lengths(
        self, tokenizer: Tokenizer, roles: pa.Array, texts: pa.Array
    ) -> np.ndarray:
        """Count the tokens that `encode` would produce for each turn in a batch."""
        escaped = (
            pa.array(map(self.escape, column.to_pylist()), pa.string())
            for column in (roles, texts)
        )
        return len(self.markers) + sum(
            count_tokens_per_text(column, [tokenizer])[0] for column in escaped
        )

    def decode(
        self, tokenizer: Tokenizer, token_ids: list[int], loss_mask: list[bool]
    ) -> DecodedTurn:
        """Decode a turn by parsing its formatted text, as a consumer without the token ids would."""
        formatted = tokenizer.encoding.decode(token_ids)
        role, text = (
            formatted.removeprefix(self.role_start)
            .removesuffix(self.turn_end)
            .split(self.role_end)
        )
        loss_text = tokenizer.encoding.decode(
            list(compress(token_ids, loss_mask))
        ).removesuffix(self.turn_end)
        return DecodedTurn(
            self.unescape(role),
            self.unescape(text),
            self.unescape(loss_text),
            len(formatted),
        )

    @cached_property
    def _marker_starts(self) -> re.Pattern:
        """Regex matching a marker's first character and any backslashes between it and the rest of the marker."""
        patterns = (
            rf"{re.escape(marker[0])}\\*+(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return re.compile("|".join(patterns))
