"""Turn texts into token ids inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caretally.llm.text import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_REMEMBERED_PARTS = 1_000_000

_RUN_PARTS = 500
_PLAIN_WORD_PATTERN = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)\z"
_ID_LIST_TYPE = pa.large_list(pa.uint32())


class TokenEncoder:
    """Gives the ids of a `tokenizers` definition, without added special tokens.

    Set `by_word` only for a tokenizer that ignores case, drops white space, and never merges across it or between
    letters and punctuation. It then sees each distinct word once, which gives the same ids several times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._separator = next(
            iter(self._tokenizer.get_added_tokens_decoder().items()), None
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        words = split_words(texts)
        # A plain word is two parts, its letters and the punctuation after them. Any other word stays whole.
        plain = pc.extract_regex(words.distinct, _PLAIN_WORD_PATTERN)
        heads = pc.coalesce(
            pc.ascii_lower(pc.struct_field(plain, "letters")), words.distinct
        )
        part_ids = self._encode_parts(
            pa.concat_arrays([heads, pc.struct_field(plain, "marks").fill_null("")])
        )
        paired = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        in_order = pa.LargeListArray.from_arrays(
            paired.offsets[::2], paired.values
        ).take(words.codes)
        return np.split(
            in_order.values.to_numpy(), in_order.offsets.to_numpy()[words.offsets[1:]]
        )[:-1]

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        if not len(parts):
            return pa.array([], _ID_LIST_TYPE)
        # The known parts come first, so they keep their numbers and the new ones follow.
        numbered = pa.concat_arrays(
            [self._known, parts.cast(pa.string())]
        ).dictionary_encode()
        new = numbered.dictionary[len(self._known) :].to_numpy(zero_copy_only=False)
        runs = [
            self._encode_run(new[start : start + _RUN_PARTS])
            for start in range(0, len(new), _RUN_PARTS)
        ]
        ids = pa.concat_arrays([self._known_ids, *runs])
        numbers = numbered.indices[len(self._known) :]
        # Frequent parts turn up early, so the newest are the ones to forget.
        self._known, self._known_ids = (
            numbered.dictionary[:MAX_REMEMBERED_PARTS],
            ids[:MAX_REMEMBERED_PARTS],
        )
        return ids.take(numbers)

    def _encode_run(self, run: Sequence[str]) -> pa.Array:
        """One call for many parts, kept apart by a special token, unless a part holds that token itself."""
        if self._separator:
            separator_id, separator = self._separator
            ids = self._ids(separator.content.join(["", *run, ""]))
            if len(cuts := np.flatnonzero(ids == separator_id)) == len(run) + 1:
                return pa.LargeListArray.from_arrays(
                    cuts - np.arange(len(cuts)), np.delete(ids, cuts)
                )
        return pa.array([self._ids(part) for part in run], _ID_LIST_TYPE)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )
