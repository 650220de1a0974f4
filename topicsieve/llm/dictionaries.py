"""Train Zstandard compression dictionaries."""

from collections.abc import Sequence

import zstandard


def train_dictionary(
    samples: Sequence[bytes], n_bytes: int, segment_bytes: int
) -> bytes | None:
    """Train a dictionary on the samples. Return None if training fails, e.g. on too few samples."""
    try:
        dictionary = zstandard.train_dictionary(
            n_bytes, list(samples), k=segment_bytes, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return None
    return dictionary.as_bytes()
