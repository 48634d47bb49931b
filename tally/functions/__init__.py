"""Column expressions shared by batch and streaming jobs. All run inside the JVM."""
from tally.functions.tokenize import NONWORD, SPACE, split_tokens, tokens_nonword, tokens_space

__all__ = ["split_tokens", "tokens_space", "tokens_nonword", "SPACE", "NONWORD"]
