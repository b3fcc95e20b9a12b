"""DataFrame transformations that implement the attendance rules and their building blocks."""
