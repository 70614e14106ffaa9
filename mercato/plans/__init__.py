"""Runnable jobs: each reads the input tables under a root folder and returns a DataFrame.

Jobs that publish tables write them to the store folder named by the session
(see ``mercato.config``) and return a summary read back from what they wrote.
"""
