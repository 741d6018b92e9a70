"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes."""

from assayhouse.llm.pieces.coding import decode_pieces, encode_pieces

__all__ = ["decode_pieces", "encode_pieces"]
