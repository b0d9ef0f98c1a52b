"""Generate labelled training examples by inserting synthetic PII into unlabelled corpus text.

All inserted values are randomly generated, not taken from real people. Hard negatives such as
dates, prices and version numbers are inserted without labels so the tagger learns to ignore them.
"""

import re
import string
from collections.abc import Sequence
from itertools import accumulate
from random import Random

from salesnest.llm.pii.patterns import Span, pattern_spans
from salesnest.llm.pii.tagger import Example

# In a template, <x3> expands to three characters from alphabet x, and <x1-4> to one to four.
# « and » delimit the labelled span.
ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "k": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
PII_TEMPLATES = {
    "email": (
        "«<l2-9>@<l3-9>.<l2-3>»",
        "«<l2-7>.<l2-8>@<l3-8>.<l2-7>.<l2-3>»",
        "«<l2-8><d1-4>@<l3-8><d0-1>.<l2-3>»",
        "«<l2-6>.<d1-3>@<l3-6><d0-1>.<l3-8>.<l2-3>»",
        "«<l3-8>[at]<l3-8>[dot]<l2-3>»",
        "«<l3-8> (at) <l3-8>.<l2-3>»",
    ),
    "ip": ("«<d1-3>.<d1-3>.<d1-3>.<d1-3>»",),
    "card": (
        "«<d15-16>»",
        "«<d4> <d4> <d4> <d4>»",
        "«<d4>-<d4>-<d4>-<d4>»",
        "«<d4> <d6> <d5>»",
    ),
    "phone": (
        "«+<d1-2> (<d3>) <d3>-<d4>»",
        "«+<d2> <d2-4> <d3-4> <d4>»",
        "«(<d3>) <d3>-<d4>»",
        "«<d3>-<d3>-<d4>»",
        "«0<d2-3> <d4> <d4>»",
    ),
    "national_id": ("«<d3>-<d2>-<d4>»",),
    "secret": (
        "«AKIA<k16>»",
        "«ghp_<m36>»",
        "«sk-<m20-32>»",
        'token = "«<h32-40>»"',
        "api_key: «<m16-32>»",
        "password=«<h10-20>»",
        "password: «<m10-16>»",
        "secret=«<m12-24>»",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "<d1-7>",
    "<d4>-<d2>-<d2>",
    "<d2>/<d2>/<d4>",
    "<d1-2>:<d2>",
    "<d4>-<d4>",
    "(<d4>)",
    "$<d1-3>,<d3>.<d2>",
    "<d1-2>.<d1>%",
    "Version <d1>.<d1-2>.",
    "v<d1>.<d1-2>.<d1-2>",
    "<u2> <u2>-<u2> <d1>.<d1>",
    "<u3-16> <u3-16>!!",
    "<u1-4><d1-3>",
    "@<l3-9>",
    "<l3-8>=<l2-8>",
    '<l3-8> = "<l3-12>"',
    "https://<l3-8>.<l3>/<l3-8>/<d1-5>",
    "the password is not a token",
)
NUM_INSERTIONS = 4
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int
) -> list[Example]:
    """Generate examples that interleave excerpts of ``texts`` with PII and hard negatives."""
    rng = Random(0)
    texts = [*texts, " ".join(_fill_template("<l1-9>", rng) for _ in range(500))]
    cumulative_lengths = list(accumulate(map(len, texts)))
    templates = [
        (kind, template) for kind, group in PII_TEMPLATES.items() for template in group
    ]
    templates += [(None, template) for template in HARD_NEGATIVE_TEMPLATES]

    def sample_excerpt() -> str:
        source = rng.choices(texts, cum_weights=cumulative_lengths)[0]
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randrange(90)].split(" ")[1:-1])

    examples = []
    for _ in range(num_examples):
        text, spans = sample_excerpt(), []
        for kind, template in rng.choices(templates, k=NUM_INSERTIONS):
            prefix, _, rest = _fill_template(template, rng).partition("«")
            value, _, suffix = rest.partition("»")
            text = f"{text} {prefix}".lstrip()
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text = f"{text}{value}{suffix}{rng.choice(('', '', '', '.', ','))} {sample_excerpt()}".rstrip()
        examples.append((text, pattern_spans(text) + spans))
    return examples


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)
