"""Readers and writers for text datasets, file trees and stored tables."""
