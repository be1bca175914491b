"""Readers: stored tables, the revision log, record trees and export shards."""
