"""SQL expression builders for text spans: structs with a zero-based ``start`` and an exclusive ``stop``.

Every expression operates on a single row and is subquadratic in both text length and span count.
"""

from __future__ import annotations

# Replaces each character of a masked span so that later searches cannot match its contents.
_MASK_CHARACTER = "\N{BULLET}"


def let(body: str, **bindings: str) -> str:
    """Bind each name in ``body`` to a value evaluated once. Spark would otherwise recompute it on every lambda call."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, combine_fn: str) -> str:
    """Compute the inclusive prefix scan of an array with the binary SQL function ``combine_fn``, in O(log n) passes."""
    scan_step = f"transform(_run, (_n, _i) -> if(_i < _lag, _n, {combine_fn}(_n, _run[_i - _lag])))"
    lags = "transform(sequence(0, int(log2(size(_numbers) + 1))), _power -> shiftleft(1, _power))"
    return let(
        f"aggregate({lags}, _numbers, (_run, _lag) -> {scan_step})", _numbers=numbers
    )


def matches(
    text: str, pattern: str, prefilter: str = "true", context_chars: int = 0
) -> str:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with code point offsets.

    Each span includes the matched ``value`` and up to ``context_chars`` characters ``before`` and ``after``
    it. ``prefilter`` is a cheap predicate that must be true for every text containing a match.
    """
    lengths = "transform(_values, (_value, _k) -> length(_gaps[_k]) + length(_value))"
    spans = f"""transform(_values, (_value, _k) -> named_struct(
        'start', _stops[_k] - length(_value), 'stop', _stops[_k], 'value', _value,
        'before', right(_gaps[_k], {context_chars}), 'after', left(_gaps[_k + 1], {context_chars})))"""
    return let(
        spans,
        _values=f"if({prefilter}, regexp_extract_all({text}, r'{pattern}', 0), array())",
        _gaps=f"if(size(_values) > 0, split({text}, r'{pattern}', -1), array())",
        _stops=prefix_scan(lengths, "try_add"),
    )


def merged(spans: str) -> str:
    """Merge overlapping and adjacent spans, and return them sorted by start."""
    starts_new_span = "_k = 0 OR _sorted[_k].start > _reach[_k - 1]"
    last_index = "coalesce(get(_firsts, _j + 1), size(_sorted)) - 1"
    return let(
        f"transform(_firsts, (_k, _j) -> named_struct('start', _sorted[_k].start, 'stop', _reach[{last_index}]))",
        _sorted=f"sort_array(transform({spans}, _span -> named_struct('start', _span.start, 'stop', _span.stop)))",
        _reach=prefix_scan("_sorted.stop", "greatest"),
        _firsts=f"filter(transform(_sorted, (_span, _k) -> _k), _k -> {starts_new_span})",
    )


def total_span_length(spans: str) -> str:
    """Sum the lengths of non-overlapping spans."""
    return (
        f"aggregate({spans}, 0L, (_total, _span) -> _total + _span.stop - _span.start)"
    )


def span_gaps(spans: str, text_length: str) -> str:
    """Return the n + 1 gaps before, between and after n sorted, non-overlapping spans. Gaps may be empty."""
    bounds = (
        f"concat(array(0), {spans}.stop), concat({spans}.start, array({text_length}))"
    )
    return (
        f"zip_with({bounds}, (_from, _to) -> named_struct('start', _from, 'stop', _to))"
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each merged span with ``replacement``, an expression that may reference the span's ``_width``."""
    gap_text = "array_join(slice(_letters, _gap.start + 1, _gap.stop - _gap.start), '')"
    replacement_text = let(replacement, _width="_runs[_g].stop - _runs[_g].start")
    pieces = f"transform({span_gaps('_runs', 'size(_letters)')}, (_gap, _g) -> {gap_text} || if(_g < size(_runs), {replacement_text}, ''))"
    rewritten = let(
        f"array_join({pieces}, '')", _runs=merged(spans), _letters=f"split({text}, '')"
    )
    return f"if(size({spans}) > 0, {rewritten}, {text})"


def mask_spans(text: str, spans: str) -> str:
    """Mask the spans in the text, preserving all character offsets."""
    return replace_spans(text, spans, f"repeat('{_MASK_CHARACTER}', _width)")


def format_spans(spans: str) -> str:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:stop`` entries."""
    return f"array_join(transform({spans}, _span -> concat_ws(':', _span.kind, _span.start, _span.stop)), ',')"
