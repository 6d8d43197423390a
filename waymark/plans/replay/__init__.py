"""Replay a log of mixed write requests with the same result as applying them sequentially.

``kinds`` normalizes requests, ``rules`` defines each kind's checks and effects, ``decide`` evaluates which requests
succeed, and ``apply`` converts those into table edits.
"""

from waymark.plans.replay.apply import replay
from waymark.plans.replay.kinds import WRITE_KINDS

__all__ = ["WRITE_KINDS", "replay"]
