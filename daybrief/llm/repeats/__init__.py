"""Find the maximal repeats in a corpus with enhanced suffix arrays, and remove their later occurrences.

`anchors` and `families` partition the candidate text so that equal strings land in the same task.
`suffix_array` indexes each task's text, `pieces` merges repeats across families, and `groups`
contains the public operators.
"""

from daybrief.llm.repeats.groups import maximal_repeats, remove_repeats

__all__ = ["maximal_repeats", "remove_repeats"]
