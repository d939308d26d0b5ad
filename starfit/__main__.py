from starfit.cli import main

main()
