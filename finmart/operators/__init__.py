"""Generic DataFrame operators; none of them knows the financial schema."""
