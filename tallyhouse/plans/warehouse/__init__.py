"""The cloud warehouse: billing and asset facts, their dimensions, and the marts built on them."""
