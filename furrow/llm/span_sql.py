"""Spark SQL expression builders for processing text spans within a row, without a shuffle."""

# Delimiter for match boundaries. Existing occurrences in the text are replaced with chr(2).
_MARK, _STAND_IN = "chr(1)", "chr(2)"

CONTEXT_CHARACTERS = 32


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running_aggregate(values: str, combine: str) -> str:
    """Build SQL for the running aggregate (prefix scan) of the array named by ``values``.

    ``combine`` is a SQL template with a ``{}`` placeholder for each of its two operands. The scan
    takes a logarithmic number of passes; appending to a result array would take quadratic time.
    """
    preceding = "so_far[place - shiftleft(1, pass)]"
    return f"""aggregate(
        sequence(0, int(log2(greatest(size({values}), 1)))), {values},
        (so_far, pass) -> transform(so_far, (own, place) ->
            IF(place < shiftleft(1, pass), own, {combine.format("own", preceding)})))"""


def matches(text: str, pattern: str) -> str:
    """Build SQL that returns the leftmost non-overlapping regex matches as an array of structs.

    Each struct has ``start`` and ``end`` offsets in code points, the matched ``value``, and the
    context ``before`` and ``after`` it, truncated at the adjacent matches.
    """
    sanitized = f"replace({text}, {_MARK}, {_STAND_IN})"
    delimited = (
        f"regexp_replace({sanitized}, r'{pattern}', concat({_MARK}, '$0', {_MARK}))"
    )
    match_structs = f"""transform(filter(sequence(0, size(parts) - 1), i -> i % 2 = 1), i -> named_struct(
        'start', ends[i - 1], 'end', ends[i], 'value', parts[i],
        'before', substr(parts[i - 1], -{CONTEXT_CHARACTERS}),
        'after', substr(parts[i + 1], 1, {CONTEXT_CHARACTERS})))"""
    end_offsets = let(
        "sizes",
        "transform(parts, part -> length(part))",
        running_aggregate("sizes", "{} + {}"),
    )
    return let(
        "parts", f"split({delimited}, {_MARK})", let("ends", end_offsets, match_structs)
    )


def with_running_max_end(spans: str, body: str) -> str:
    """Bind ``reach`` in ``body``, where ``reach[i]`` is the maximum end of the first ``i`` spans.

    ``spans`` is the name of an array of spans.
    """
    running_max = running_aggregate("span_ends", "greatest({}, {})")
    max_ends = let("span_ends", f"concat(array(0), {spans}.end)", running_max)
    return let("reach", max_ends, body)


def replace_spans(text: str, spans: str, placeholder: str) -> str:
    """Build SQL that replaces each span in ``text`` with ``placeholder``.

    ``spans`` is the name of an array sorted by start, and ``placeholder`` may refer to ``span``.
    Overlapping spans are merged and use the first span's placeholder.
    """
    prefix = "array_join(slice(letters, reach[i] + 1, span.start - reach[i]), '')"
    segment = f"IF(span.start < reach[i], '', {prefix} || {placeholder})"
    segments = f"transform({spans}, (span, i) -> {segment})"
    replaced = f"array_join({segments}, '') || substr({text}, reach[size({spans})] + 1)"
    replaced = let(
        "letters", f"split({text}, '')", with_running_max_end(spans, replaced)
    )
    return f"IF(size({spans}) > 0, {replaced}, {text})"
