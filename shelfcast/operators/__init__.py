"""DataFrame operators. They take series keys as a parameter and chain with ``transform``."""
