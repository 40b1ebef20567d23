"""Column-level building blocks: JSON access on variants and hexadecimal decoding."""
