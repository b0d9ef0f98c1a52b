"""Seed words and punctuation for each token class. Additional insults are learned in training."""

# Words by language and token class. All four languages share one state machine, so words that are
# common in another of them with a different meaning, such as the German "du", are excluded.
SEED_WORDS = {
    "en": {
        "insult": """asshole bastard bitch cretin dimwit dumbass idiot idiotic idiots imbecile moron
            moronic morons scumbag stupid""",
        "slight": """disgusting dumb fool garbage jerk loser pathetic pig scum ugly useless
            worthless""",
        "violence": """beat burn choke destroy hang hurt kill murder punch shoot smash stab
            strangle""",
        "intent": "going gonna i'd i'll shall should wanna want we'll will would",
        "target": "he he's her him she she's them they they're u you you're your yours yourself",
        "writer": "i i've we we've",
        "negator": """ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no
            nobody nor not wasn't weren't wouldn't""",
        "report": """according alleged called claimed claims quoted replied reported said says
            shouted testified told tweeted writes wrote yelled""",
        "filler": "a an are at be ever is just really so such that the to very was were",
        "pause": "although because but however whereas",
    },
    "de": {
        "insult": "arschloch dummkopf idioten idiotin mistkerl schwachkopf trottel vollidiot",
        "slight": "blöd dumm erbärmlich hässlich versager widerlich",
        "violence": "erschießen erstechen erwürgen töten umbringen verprügeln",
        "intent": "sollte werde werden",
        "target": "bist dein deine dich dir euch seid",
        "writer": "ich wir",
        "negator": "kein keine nicht nie niemals",
        "report": "behauptet behauptete rief sagt sagte schrieb",
        "filler": "ein eine ist sehr",
        "pause": "aber obwohl weil",
    },
    "fr": {
        "insult": "abruti connard connasse crétin idiote imbécile salaud salope stupide",
        "slight": "minable moche ordure pathétique",
        "violence": "étrangler frapper poignarder tabasser tuer",
        "intent": "allons vais veux",
        "target": "t'es te toi tu vous",
        "writer": "j'ai je",
        "negator": "jamais pas",
        "report": "affirme crié disait dit écrit",
        "filler": "es est êtes très un une",
        "pause": "cependant mais",
    },
    "es": {
        "insult": "cabrón estúpida estúpido gilipollas idiota idiotas imbécil pendejo",
        "slight": "asqueroso basura inútil patético tonto",
        "violence": "apuñalar estrangular golpear matar",
        "intent": "quiero vamos voy",
        "target": "eres sois te tú usted",
        "writer": "yo",
        "negator": "jamás nadie nunca",
        "report": "afirmó dijo escribió gritó según",
        "filler": "muy un una",
        "pause": "aunque pero porque",
    },
}
PUNCTUATION = {"pause": ",;:", "stop": ".!?", "quote": '"“”„«»', "break": "\n"}
# Words that expand to two token classes.
CONTRACTIONS = {
    "won't": ("intent", "negator"),
    "golpearte": ("violence", "target"),
    "matarte": ("violence", "target"),
}
# Leetspeak digits substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {"a": "4", "e": "3", "i": "1", "o": "0", "s": "5", "t": "7"}


def get_seed_classes() -> dict[str, str]:
    """Map each seed word and punctuation mark to its token class."""
    word_lists = [
        (token_class, words.split())
        for lexicon in SEED_WORDS.values()
        for token_class, words in lexicon.items()
    ]
    return {
        token: token_class
        for token_class, tokens in [*word_lists, *PUNCTUATION.items()]
        for token in tokens
    }
