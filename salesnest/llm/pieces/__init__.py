"""Sample distinct SentencePiece segmentations and decode them back to text."""

from salesnest.llm.pieces.encoding import decode_pieces, sample_segmentations
from salesnest.llm.pieces.vocabulary import Vocabulary, load_vocabulary

__all__ = ["Vocabulary", "decode_pieces", "load_vocabulary", "sample_segmentations"]
