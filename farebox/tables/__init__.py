"""Tables: the typed trip table and its read-optimised copies."""
