from basketlens.cli import main

main()
