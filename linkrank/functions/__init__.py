"""Column-level building blocks shared by the operators."""

from linkrank.functions.tokens import non_empty, scrub, strip, token, token_count, tokens

__all__ = ["non_empty", "scrub", "strip", "token", "token_count", "tokens"]
