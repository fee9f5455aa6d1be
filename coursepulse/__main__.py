from coursepulse.cli import main

main()
