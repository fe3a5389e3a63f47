"""Optimizer barrier that prevents large expressions from being inlined."""


def pushdown_barrier(expression: str) -> str:
    """Wrap the SQL ``expression`` in a single-row generator, for use in a select list.

    Predicate pushdown inlines a plain expression into every downstream filter that references it,
    and the JVM does not JIT-compile generated methods larger than 8,000 bytes. Filters on a
    generator's output are not pushed down, and its code is generated in a separate method.
    """
    return f"stack(1, {expression})"
