"""Tokenize and classify an HTML element's id, class and role attributes."""

import re

# Tokens commonly found in ids, classes and roles, grouped by the page region they usually indicate.
MAIN_TOKENS = frozenset("article body content entry main post prose story text".split())
FRAME_TOKENS = frozenset(
    """bottom breadcrumb colophon contentinfo copyright foot footer head header legal masthead menu nav navbar
    navigation pager pagination skip toolbar topbar""".split()
)
SIDEBAR_TOKENS = frozenset(
    """aside complementary popular rail recommended related share sharing side sidebar social tags teaser trending
    widget""".split()
)
ADVERT_TOKENS = frozenset(
    "ad adsbygoogle advert advertisement advertising banner promo promotion sponsor sponsored".split()
)
NOTICE_TOKENS = frozenset(
    "alert consent cookie dialog gdpr login modal newsletter notice paywall popup search signup subscribe".split()
)
COMMENT_TOKENS = frozenset(
    "comment commentlist discussion feedback replies reply respond response".split()
)
BOILERPLATE_TOKEN_GROUPS = (
    FRAME_TOKENS,
    SIDEBAR_TOKENS,
    ADVERT_TOKENS,
    NOTICE_TOKENS,
    COMMENT_TOKENS,
)
TOKEN_BITS = {
    token: 1 << bit
    for bit, group in enumerate((MAIN_TOKENS, *BOILERPLATE_TOKEN_GROUPS))
    for token in group
}
TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Boilerplate tokens that are also ordinary words, so they can appear in an article's own section anchors.
AMBIGUOUS_TOKENS = frozenset(
    """alert bottom complementary consent dialog discussion feedback foot head legal modal notice popular promotion rail
    respond response search sharing side skip social""".split()
)
# Topic-neutral tokens that appear alongside boilerplate tokens in the names of page components.
LAYOUT_TOKENS = frozenset(
    """a also and area bar block box col column container form global inline inner item leave left link list media
    module more most our page panel primary reader right secondary section site slot the this thread title to top unit
    up us user wrap wrapper your""".split()
)
SITE_TOKENS = LAYOUT_TOKENS | TOKEN_BITS.keys()


def tokenize_names(names: str) -> list[str]:
    """Split names into lowercase tokens, singularizing plurals of ``SITE_TOKENS``."""
    words = (token.lower() for token in TOKEN_PATTERN.findall(names))
    return [
        (
            word[:-1]
            if word not in SITE_TOKENS and word.removesuffix("s") in SITE_TOKENS
            else word
        )
        for word in words
    ]


def token_bits(names: str) -> int:
    """Return a bitmask of matched token groups: bit 0 for main content and one higher bit per boilerplate group."""
    mask = 0
    for token in tokenize_names(names):
        mask |= TOKEN_BITS.get(token, 0)
    return mask
