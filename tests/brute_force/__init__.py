"""Pure-Python reference implementations of every job for small tables, sharing no code with the library.

Events are applied sequentially to mutable tables, arithmetic is exact, and every lookup is a linear scan.
"""

from tests.brute_force import analysis, batch, outgoing, streams
from tests.brute_force.world import World

EXPECTED = {
    name.removeprefix("expect_"): function
    for module in (batch, outgoing, streams, analysis)
    for name, function in vars(module).items()
    if name.startswith("expect_")
}

__all__ = ["EXPECTED", "World"]
