"""Definitions of the five feeds: source format, schema, validation rules and deduplication order."""

from claimlake.feeds.claims import CLAIMS_BATCH, CLAIMS_STREAM
from claimlake.feeds.diagnoses import DIAGNOSES
from claimlake.feeds.feed import Feed
from claimlake.feeds.members import MEMBERS
from claimlake.feeds.providers import PROVIDERS

CLAIM_FEEDS = (CLAIMS_BATCH, CLAIMS_STREAM)
FEEDS = (*CLAIM_FEEDS, MEMBERS, PROVIDERS, DIAGNOSES)

__all__ = [
    "CLAIM_FEEDS",
    "CLAIMS_BATCH",
    "CLAIMS_STREAM",
    "DIAGNOSES",
    "FEEDS",
    "MEMBERS",
    "PROVIDERS",
    "Feed",
]
