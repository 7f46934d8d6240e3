"""Reading landing tables, raw envelopes and generated data; writing tables."""
