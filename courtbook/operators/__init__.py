"""Domain-agnostic relational operators that tolerate key skew."""
