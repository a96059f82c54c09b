"""Fault injection for crashing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from placewise.sources.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at_move(number: int, into: str = "") -> Iterator[None]:
    """Fail the n-th move to a path containing ``into`` and assert that the block raises that error."""
    original_move_to = Location.move_to
    matching_moves = []

    def failing_move_to(source: Location, target: Location) -> None:
        if into in target.uri:
            matching_moves.append(target.uri)
            if len(matching_moves) >= number:
                raise SimulatedCrash("planned crash")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Location, "move_to", failing_move_to)
        yield
