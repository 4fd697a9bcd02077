"""Score texts with a trigram language model stored in sharded, memory-mapped Elias-Fano tries."""

from turnout.llm.ngrams.model import NgramModel, Smoothing, fit_ngram_model

__all__ = ["NgramModel", "Smoothing", "fit_ngram_model"]
