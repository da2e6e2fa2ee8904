"""What a Python worker keeps from one task to the next.

Workers serve many jobs of a session. Each keeps one large helper at a time, such as
a tokenizer with the pieces that it remembers, so that those of earlier steps don't pile up.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The worker's helper of this name, built if the last one was another."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = build()
    return _KEPT[key]


def forget() -> None:
    """Make room for a step that needs much memory itself."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()  # helpers may refer to themselves
