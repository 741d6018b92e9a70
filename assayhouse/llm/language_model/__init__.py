"""An n-gram language model backed by a sharded Elias-Fano trie, so that it can scale with the corpus."""

from assayhouse.llm.language_model.model import LanguageModel
from assayhouse.llm.language_model.scoring import score_documents
from assayhouse.llm.language_model.training import train_language_model

__all__ = ["LanguageModel", "score_documents", "train_language_model"]
