"""Readers and writers: warehouse folders, the catalog, JSON file trees and JDBC databases."""
